"""Loading raw shop rows (customers, orders, products) into typed tables.

Raw rows hold every literal as text. A row is accepted when its key is
non-null and occurs in exactly one raw row (every row of a repeated key is
rejected), every value fits its declared type (real calendar dates and
timestamps in the declared forms, decimals that fit DECIMAL(10,2) after
rounding, texts within their VARCHAR length), and, for orders, the customer
is null or an accepted customer. Rejected rows go to a quarantine with every
reason that applies; accepted rows are appended to typed catalog tables
declared with the target DDL.

Key counts come from a grouped aggregate joined back by key (adaptive
execution splits a hot key's partition), never from a window that would
send a hot key to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.literals import (decimal_overflows, decimal_well_formed, strict_date,
                                        strict_decimal, strict_timestamp)
from verdant.operators.tables import append_rows, ensure_namespace, table_exists, write_parquet
from verdant.sources.readers import read_table
from verdant.workspace import quote_ident, run_folder, unique_name

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str            # 'key', 'text', 'date', 'timestamp', 'decimal', 'ref'
    limit: int = 0       # VARCHAR length for texts
    sql_type: str = ""


@dataclass(frozen=True)
class TableSpec:
    table: str           # typed table name
    raw: str             # raw table name
    key: str
    columns: tuple[FieldSpec, ...]

    def ddl(self) -> str:
        return ", ".join(f"{quote_ident(c.name)} {c.sql_type}" for c in self.columns)


# Declared targets: keys INT, texts VARCHAR(n), DATE, TIMESTAMP and DECIMAL(10,2).
CUSTOMERS = TableSpec("customers", "shop_customers", "customer_id", (
    FieldSpec("customer_id", "key", sql_type="INT"),
    FieldSpec("first_name", "text", 100, "VARCHAR(100)"),
    FieldSpec("last_name", "text", 100, "VARCHAR(100)"),
    FieldSpec("email", "text", 100, "VARCHAR(100)"),
    FieldSpec("date_of_birth", "date", sql_type="DATE"),
    FieldSpec("registration_date", "timestamp", sql_type="TIMESTAMP_NTZ"),
))
ORDERS = TableSpec("orders", "shop_orders", "order_id", (
    FieldSpec("order_id", "key", sql_type="INT"),
    FieldSpec("customer_id", "ref", sql_type="INT"),
    FieldSpec("order_date", "timestamp", sql_type="TIMESTAMP_NTZ"),
    FieldSpec("order_amount", "decimal", sql_type="DECIMAL(10,2)"),
    FieldSpec("status", "text", 50, "VARCHAR(50)"),
))
PRODUCTS = TableSpec("products", "shop_products", "product_id", (
    FieldSpec("product_id", "key", sql_type="INT"),
    FieldSpec("product_name", "text", 100, "VARCHAR(100)"),
    FieldSpec("category", "text", 100, "VARCHAR(100)"),
    FieldSpec("price", "decimal", sql_type="DECIMAL(10,2)"),
))
SPECS = (CUSTOMERS, ORDERS, PRODUCTS)


def converted(c: FieldSpec) -> Column:
    col = F.col(c.name)
    if c.kind == "date":
        return strict_date(col)
    if c.kind == "timestamp":
        return strict_timestamp(col)
    if c.kind == "decimal":
        return strict_decimal(col)
    return col


def value_problem(c: FieldSpec) -> Column:
    """The type problem of a non-null value, or null."""
    col = F.col(c.name)
    if c.kind == "text":
        return F.when(F.char_length(col) > c.limit, F.lit("too_long"))
    if c.kind == "date":
        return F.when(col.isNotNull() & strict_date(col).isNull(), F.lit("bad_date"))
    if c.kind == "timestamp":
        return F.when(col.isNotNull() & strict_timestamp(col).isNull(), F.lit("bad_timestamp"))
    if c.kind == "decimal":
        return (F.when(col.isNotNull() & ~decimal_well_formed(col), F.lit("bad_decimal"))
                 .when(decimal_overflows(col), F.lit("decimal_overflow")))
    if c.kind in ("key", "ref"):
        return F.when((col < INT_MIN) | (col > INT_MAX), F.lit("out_of_range"))
    return F.lit(None).cast("string")


def type_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per (column, problem): raw rows whose value does not fit its declared type."""
    items = F.array_compact(F.array(*[
        F.when(value_problem(c).isNotNull(), F.struct(F.lit(c.name).alias("column_name"),
                                                       value_problem(c).alias("problem")))
        for c in spec.columns if c.kind not in ("key", "ref")]))
    return (raw.select(F.explode(items).alias("v"))
               .groupBy(F.lit(spec.table).alias("table_name"), F.col("v.column_name").alias("column_name"),
                        F.col("v.problem").alias("problem"))
               .agg(F.count(F.lit(1)).alias("rows")))


def key_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys that are null or shared by two or more raw rows, with their row counts."""
    return (raw.groupBy(F.col(spec.key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("key_value").isNull() | (F.col("rows") >= 2))
               .select(F.lit(spec.table).alias("table_name"), "key_value", "rows"))


def unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders naming a customer id that no customer row holds (null customers are allowed)."""
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return orders.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti") \
                 .select(*orders.columns)


def check_rows(raw: DataFrame, spec: TableSpec, *, existing_keys: DataFrame | None = None,
               accepted_customers: DataFrame | None = None) -> DataFrame:
    """Raw rows with ``reasons``: every rule they break (empty when accepted) and typed values."""
    key = spec.key
    counts = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    df = raw.join(counts, raw[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    checks = [F.when(F.col(key).isNull(), F.lit(f"{key}:null")),
              F.when(F.col(key).isNotNull() & (F.col("_key_rows") > 1), F.lit(f"{key}:repeated"))]
    if existing_keys is not None:
        ek = existing_keys.select(F.col(key).alias("_existing")).distinct().withColumn("_exists", F.lit(True))
        df = df.join(ek, df[key] == ek["_existing"], "left").drop("_existing")
        checks.append(F.when(F.col("_exists"), F.lit(f"{key}:exists")))
    for c in spec.columns:
        checks.append(F.when(value_problem(c).isNotNull(), F.concat(F.lit(f"{c.name}:"), value_problem(c))))
    if accepted_customers is not None:
        ok = accepted_customers.select(F.col("customer_id").alias("_cust")).distinct() \
                               .withColumn("_known", F.lit(True))
        df = df.join(ok, df["customer_id"] == ok["_cust"], "left").drop("_cust")
        checks.append(F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(),
                             F.lit("customer_id:unknown")))
    return df.withColumn("reasons", F.array_compact(F.array(*checks)))


def typed(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted rows converted to their declared types (keys as bigint)."""
    return (checked.where(F.size("reasons") == 0)
            .select(*[converted(c).cast("long").alias(c.name) if c.kind in ("key", "ref")
                      else converted(c).alias(c.name) for c in spec.columns]))


def create_typed_table(spark: SparkSession, namespace: str, spec: TableSpec) -> str:
    name = f"{namespace}.{spec.table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({spec.ddl()}) USING parquet")
    return name


@dataclass
class LoadResult:
    table: str
    accepted: DataFrame
    quarantine: DataFrame
    raw_rows: int
    accepted_rows: int


def load_table(spark: SparkSession, raw: DataFrame, spec: TableSpec, namespace: str, work: str, *,
               accepted_customers: DataFrame | None = None) -> LoadResult:
    """Check raw rows against the target and its existing keys, quarantine the rejects, append the rest."""
    name = create_typed_table(spark, namespace, spec)
    existing = spark.table(name).select(spec.key) if table_exists(spark, name) else None
    checked = check_rows(raw, spec, existing_keys=existing, accepted_customers=accepted_customers)
    staged = write_parquet(checked, f"{work}/checked/{spec.table}-{unique_name('r')}")
    quarantine = write_parquet(staged.where(F.size("reasons") > 0).select(*raw.columns, "reasons"),
                               f"{work}/quarantine/{spec.table}-{unique_name('r')}")
    accepted = typed(staged, spec)
    append_rows(accepted, name)
    n_acc = accepted.count()
    return LoadResult(name, accepted, quarantine, staged.count(), n_acc)


def load_shop(spark: SparkSession, data_dir: str, namespace: str, work: str) -> dict[str, LoadResult]:
    """Customers first, then products and orders (orders may only name accepted customers)."""
    ensure_namespace(spark, namespace, f"{work}/tables")
    out = {}
    out["customers"] = load_table(spark, read_table(spark, data_dir, CUSTOMERS.raw), CUSTOMERS, namespace, work)
    out["products"] = load_table(spark, read_table(spark, data_dir, PRODUCTS.raw), PRODUCTS, namespace, work)
    out["orders"] = load_table(spark, read_table(spark, data_dir, ORDERS.raw), ORDERS, namespace, work,
                               accepted_customers=spark.table(out["customers"].table))
    return out


def _typed_query(spark: SparkSession, data_dir: str, spec: TableSpec, job: str) -> DataFrame:
    work = run_folder(spark, job)
    ns = unique_name("shop")
    ensure_namespace(spark, ns, f"{work}/tables")
    customers = None
    if spec is ORDERS:
        customers = load_table(spark, read_table(spark, data_dir, CUSTOMERS.raw), CUSTOMERS, ns, work).table
        customers = spark.table(customers)
    res = load_table(spark, read_table(spark, data_dir, spec.raw), spec, ns, work,
                     accepted_customers=customers)
    t = spark.table(res.table)
    return t.select(*[F.col(c.name).cast("long") if c.kind in ("key", "ref") else F.col(c.name)
                      for c in spec.columns])


# Query entry points.

def typed_customer_insert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_query(spark, data_dir, CUSTOMERS, "typed_customer_insert")


def typed_order_insert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_query(spark, data_dir, ORDERS, "typed_order_insert")


def typed_product_insert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_query(spark, data_dir, PRODUCTS, "typed_product_insert")


def load_shop_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_folder(spark, "load_shop_tables")
    res = load_shop(spark, data_dir, unique_name("shop"), work)
    rows = [(name, r.accepted_rows, r.raw_rows - r.accepted_rows) for name, r in res.items()]
    return spark.createDataFrame(rows, "table_name string, accepted bigint, rejected bigint")


def order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Number, exact total and first and last date of each typed customer's typed orders."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("total_amount"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        F.col("customer_id").cast("long"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        "first_order", "last_order")


def customer_order_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = load_shop(spark, data_dir, unique_name("shop"), run_folder(spark, "customer_order_summary"))
    return order_summary(spark.table(loaded["customers"].table), spark.table(loaded["orders"].table))


def cohort_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of the customers registered in each month, by months since then.

    Orders are added up per customer and month first, so one customer with very
    many orders costs no task more than others.
    """
    month = lambda date: 12 * F.year(date) + F.month(date)
    dated = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month"))
    sizes = dated.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    monthly = (orders.where(F.col("order_date").isNotNull()).groupBy("customer_id", month("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("amount")))
    since = (F.col("month") - month("cohort_month")).cast("int")
    active = (monthly.join(dated, "customer_id").withColumn("months_since", since).where("months_since >= 0")
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
                   F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "active_customers", "orders", "total_amount")


def customer_cohort_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = load_shop(spark, data_dir, unique_name("shop"), run_folder(spark, "customer_cohort_orders"))
    return cohort_orders(spark.table(loaded["customers"].table), spark.table(loaded["orders"].table))


def shop_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [key_violations(read_table(spark, data_dir, s.raw), s) for s in SPECS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orders_unknown_customer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_customers(read_table(spark, data_dir, ORDERS.raw), read_table(spark, data_dir, CUSTOMERS.raw))


def declared_type_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [type_violations(read_table(spark, data_dir, s.raw), s) for s in SPECS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ORDER_FILE_SCHEMA = ("order_id string, customer_id string, order_date string, order_amount string, "
                     "status string, _malformed string")


def bulk_append_orders(spark: SparkSession, csv_path: str, table: str, work: str) -> DataFrame:
    """Append a headed order file to the typed orders table by column position, all or nothing.

    Columns are taken by position (the header's names are ignored). Every line
    is checked against the table's rules, the keys already in the table and
    the customers in the customers table beside it; a single bad line leaves
    the table untouched. Returns one report row.
    """
    raw = (spark.read.schema(ORDER_FILE_SCHEMA).option("header", True).option("enforceSchema", True)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_malformed")
           .csv(csv_path))
    ids_ok = F.col("order_id").rlike(r"^\s*-?[0-9]+\s*$") | F.col("order_id").isNull()
    cust_ok = F.col("customer_id").rlike(r"^\s*-?[0-9]+\s*$") | F.col("customer_id").isNull()
    parsed = raw.select(
        F.col("order_id").try_cast("long").alias("order_id"),
        F.col("customer_id").try_cast("long").alias("customer_id"),
        "order_date", "order_amount", "status",
        F.array_compact(F.array(
            F.when(F.col("_malformed").isNotNull(), F.lit("line:malformed")),
            F.when(~ids_ok, F.lit("order_id:type")),
            F.when(~cust_ok, F.lit("customer_id:type")))).alias("_line_reasons"))
    namespace = table.rsplit(".", 1)[0]
    customers = spark.table(f"{namespace}.{CUSTOMERS.table}") \
        if table_exists(spark, f"{namespace}.{CUSTOMERS.table}") else None
    existing = spark.table(table).select("order_id") if table_exists(spark, table) else None
    checked = check_rows(parsed, ORDERS, existing_keys=existing, accepted_customers=customers)
    checked = checked.withColumn("reasons", F.concat("_line_reasons", "reasons"))
    staged = write_parquet(checked.drop("_line_reasons"), f"{work}/checked-{unique_name('f')}")
    total = staged.count()
    bad = staged.where(F.size("reasons") > 0).count()
    if bad == 0:
        append_rows(typed(staged, ORDERS), table)
    status = "appended" if bad == 0 else "rejected"
    return spark.createDataFrame([(csv_path.rsplit("/", 1)[-1], total, bad, total if bad == 0 else 0, status)],
                                 "file string, file_rows bigint, rejected_rows bigint, "
                                 "appended_rows bigint, status string")
