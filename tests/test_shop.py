import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from verdant.functions.literals import strict_date, strict_decimal, strict_timestamp
from verdant.plans import shop as SH
from verdant.plans import shop_sql as S

CASES = [
    ("typed_customer_insert_query", S.TYPED_CUSTOMER_INSERT),
    ("typed_order_insert_query", S.TYPED_ORDER_INSERT),
    ("typed_product_insert_query", S.TYPED_PRODUCT_INSERT),
    ("load_shop_tables_query", S.LOAD_SHOP_TABLES),
    ("customer_order_summary_query", S.CUSTOMER_ORDER_SUMMARY),
    ("customer_cohort_orders_query", S.CUSTOMER_COHORT_ORDERS),
    ("shop_key_violations_query", S.SHOP_KEY_VIOLATIONS),
    ("orders_unknown_customer_query", S.ORDERS_UNKNOWN_CUSTOMER),
    ("declared_type_violations_query", S.DECLARED_TYPE_VIOLATIONS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(SH, fn)(spark, d), d, sql)


def test_literal_rules(spark):
    df = spark.createDataFrame([("2023-02-28", "2023-02-28 23:59:59", " 12.345 "),
                                ("2023-02-30", "2023-02-30 10:00:00", "99999999.995"),
                                ("28/02/2023", "2023-02-28 24:00:00", "1,5"),
                                ("2023-2-3", "2023-02-28T10:00:00", "-0.005"),
                                (None, None, "100000000.00")], "d string, t string, x string")
    rows = df.select(strict_date(F.col("d")), strict_timestamp(F.col("t")),
                     strict_decimal(F.col("x"))).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2023, 2, 28), dt.datetime(2023, 2, 28, 23, 59, 59), decimal.Decimal("12.35")),
        (None, None, None), (None, None, None),
        (None, None, decimal.Decimal("-0.01")), (None, None, None)]


def test_seed_rows_pass_and_bad_rows_fail(spark, tmp_path):
    # Hand-made shop rows: valid rows plus one row per rule broken.
    cust = spark.createDataFrame(
        [(1, "Mira", "Voss", "mira@example.com", "1979-11-02", "2022-06-03 17:45:10"),
         (2, "Tomas", "Lind", "tomas@example.com", "1994-02-28", "2022-07-21 06:05:59"),
         (2, "Tove", "Lind", None, None, None),
         (None, "No", "Key", None, None, None)],
        "customer_id long, first_name string, last_name string, email string, "
        "date_of_birth string, registration_date string")
    checked = SH.check_rows(cust, SH.CUSTOMERS)
    reasons = {(r.customer_id, r.first_name): r.reasons for r in checked.collect()}
    assert reasons[(1, "Mira")] == []
    assert reasons[(2, "Tomas")] == ["customer_id:repeated"]
    assert reasons[(None, "No")] == ["customer_id:null"]
    orders = spark.createDataFrame(
        [(1, 1, "2022-08-01 13:20:05", "17.35", "Completed"),
         (2, None, "2022-08-09 00:00:00", "8.90", "Pending"),
         (3, 9, "2022-09-14 21:11:42", "63.00", "Shipped"),
         (4, 1, "2022-10-30 07:07:07", "100000000.00", "Cancelled"),
         (5, 1, "2022-12-24 18:30:30", "5.05", "x" * 51)],
        "order_id long, customer_id long, order_date string, order_amount string, status string")
    accepted = SH.typed(checked, SH.CUSTOMERS)
    oc = SH.check_rows(orders, SH.ORDERS, accepted_customers=accepted)
    got = {r.order_id: r.reasons for r in oc.collect()}
    assert got == {1: [], 2: [], 3: ["customer_id:unknown"], 4: ["order_amount:decimal_overflow"],
                   5: ["status:too_long"]}
