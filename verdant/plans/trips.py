"""Monthly trip files and the trip store they reload into.

Incoming files are named ``trips_YYYY-MM_NNN.parquet``; a file's month comes
from its name, a record's pickup month from its pickup timestamp, and the two
disagree for late and early lines. The store is a catalog table partitioned
by pickup (year, month), so a month can be replaced or dropped on its own and
yearly reports read only partition columns.

A yearly reload takes the months 1, 2, ... of the year for which files exist,
stopping at the first month without one. Two modes:

* ``keep`` reproduces month-by-month delete-then-append: the store's rows in
  the loaded months are replaced by the incoming lines dated in them, except
  lines dated in a loaded month later than their own file's; lines dated
  outside the loaded months (or undated) are appended. A rerun appends those
  again, as a sequential delete-then-append would.
* ``strict`` diverts every line not dated in its file's month to a
  quarantine, stages and checks the new or changed months, then publishes and
  records them all; it is idempotent and resumes after a stop.

All loaded months are replaced in one write that holds no rows of other months,
so a stray row can never wipe a partition it happens to land in, and a loaded
month left without rows is dropped rather than left stale.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from verdant.functions.calendar import file_month, file_year, in_year, month_index
from verdant.operators.ordering import row_number_by
from verdant.operators.tables import (append_rows, create_if_missing, drop_partitions,
                                      ensure_namespace, overwrite_partitions, replace_table,
                                      write_parquet)
from verdant.sources.readers import read_table
from verdant.sources.schemas import TRIP_COLUMNS
from verdant.workspace import run_folder, unique_name

TRIP_COLS = [f.name for f in TRIP_COLUMNS.fields]
PARTITIONS = ("pickup_yy", "pickup_mm")


def _pickup():
    return F.col("tpep_pickup_datetime")
YEAR = 2023
LINES_PER_BLOCK = 1 << 20  # lines of one file numbered by one task


def trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_files")


def trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_store")


def with_file_month(files: DataFrame) -> DataFrame:
    return (files.withColumn("file_yy", file_year(F.col("file_name")))
                 .withColumn("file_mm", file_month(F.col("file_name"))))


def pickup_year_month(files: DataFrame) -> DataFrame:
    return files.select("file_name", "file_row", "trip_id",
                        F.year(_pickup()).alias("yy"), F.month(_pickup()).alias("mm"))


def first_rows(files: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every file (the filter reaches the Parquet scan)."""
    return files.where(F.col("file_row") < n)


def stray_lines(files: DataFrame) -> DataFrame:
    """Lines not dated in the month their file is named for, with the reason."""
    f = with_file_month(files)
    pick = month_index(F.year(_pickup()), F.month(_pickup()))
    named = month_index(F.col("file_yy"), F.col("file_mm"))
    reason = (F.when(_pickup().isNull(), "null_pickup")
               .when(pick < named, "before_file_month")
               .when(pick > named, "after_file_month"))
    return (f.withColumn("reason", reason).where(F.col("reason").isNotNull())
             .select("file_name", "file_row", "trip_id", "tpep_pickup_datetime",
                     F.col("file_yy"), F.col("file_mm"), "reason"))


def batch_positions(files: DataFrame) -> DataFrame:
    """Each line's 0-based position in its month's batch: files by name, lines by position."""
    f = with_file_month(files)
    numbered = row_number_by(f, ["file_yy", "file_mm"],
                             [F.col("file_name").asc(), F.col("file_row").asc()],
                             blocks=[F.col("file_name"), F.floor(F.col("file_row") / LINES_PER_BLOCK)],
                             name="_rn")
    return numbered.withColumn("batch_index", F.col("_rn") - 1).drop("_rn")


def trips_of_year(store: DataFrame, year: int = YEAR) -> DataFrame:
    return store.where(in_year(_pickup(), year))


def monthly_counts(store: DataFrame, year: int = YEAR) -> DataFrame:
    """Records per pickup (year, month) of one year, in calendar order."""
    return (trips_of_year(store, year)
            .groupBy(F.year(_pickup()).alias("yy"), F.month(_pickup()).alias("mm"))
            .agg(F.count(F.lit(1)).alias("records"))
            .orderBy("yy", "mm"))


def available_months(files: DataFrame, year: int) -> list[int]:
    """Months 1, 2, ... of ``year`` that have at least one file, up to the first gap.

    Only file names are read; at most twelve (year, month) pairs reach the driver.
    """
    names = files.select("file_name").where(F.col("file_name").startswith(f"trips_{year:04d}-")).distinct()
    present = {r.file_mm for r in with_file_month(names)
               .where(F.col("file_yy") == year).select("file_mm").distinct().collect()}
    months = []
    for m in range(1, 13):
        if m not in present:
            break
        months.append(m)
    return months


def months_in_folder(spark: SparkSession, folder: str, year: int) -> tuple[list[int], list[str]]:
    """Months 1, 2, ... of ``year`` with a delivered file in ``folder`` (empty files count),
    up to the first gap, and the paths of their files.

    Spark's binary-file source lists the folder; only paths are selected, so no
    file content is read.
    """
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", f"trips_{year:04d}-*.parquet")
               .load(folder).select("path"))
    named = listing.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
    rows = with_file_month(named).where(F.col("file_yy") == year).select("path", "file_mm").collect()
    present = {r.file_mm for r in rows}
    months = []
    for m in range(1, 13):
        if m not in present:
            break
        months.append(m)
    return months, sorted(r.path for r in rows if r.file_mm in months)


def files_of_months(files: DataFrame, year: int, months: list[int]) -> DataFrame:
    """Lines of the files of the given months; the name prefixes reach the Parquet scan."""
    by_name = F.lit(False)
    for m in months:
        by_name = by_name | F.col("file_name").startswith(f"trips_{year:04d}-{m:02d}_")
    return with_file_month(files.where(by_name))


def scanned_files(files: DataFrame, year: int = YEAR) -> DataFrame:
    """Files a yearly reload reads, with their month and line count."""
    months = available_months(files, year)
    return (files_of_months(files, year, months)
            .groupBy("file_name", F.col("file_yy").alias("yy"), F.col("file_mm").alias("mm"))
            .agg(F.count(F.lit(1)).alias("rows")))


# ---- the store -------------------------------------------------------------

def store_rows(df: DataFrame, origin: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trip rows in store layout: trip columns, batch_index, origin and pickup partitions
    (plus any ``extra`` columns of ``df``)."""
    bi = F.col("batch_index") if "batch_index" in df.columns else F.lit(None).cast("long")
    return df.select(*TRIP_COLS, bi.cast("long").alias("batch_index"),
                     F.lit(origin).alias("origin"), *extra,
                     F.year(_pickup()).alias("pickup_yy"), F.month(_pickup()).alias("pickup_mm"))


def create_store(spark: SparkSession, namespace: str, table: str, location: str | None = None) -> str:
    """Create the namespace and an empty partitioned store table unless they exist."""
    ensure_namespace(spark, namespace, location)
    name = f"{namespace}.{table}"
    empty = store_rows(spark.createDataFrame([], TRIP_COLUMNS), "file")
    create_if_missing(empty, name, partition_by=PARTITIONS)
    return name


def seed_store(snapshot: DataFrame, name: str) -> None:
    """Replace the store table with an existing store snapshot (rows tagged 'store')."""
    replace_table(store_rows(snapshot, "store").hint("rebalance", *PARTITIONS), name,
                  partition_by=PARTITIONS)


def read_store(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*TRIP_COLS, "batch_index")


def store_counts(spark: SparkSession, name: str, year: int) -> DataFrame:
    """Records per pickup month of ``year``, from partition columns only."""
    return (spark.table(name).where(F.col("pickup_yy") == year)
            .groupBy(F.col("pickup_yy").alias("yy"), F.col("pickup_mm").alias("mm"))
            .agg(F.count(F.lit(1)).alias("records")).orderBy("yy", "mm"))


def delete_month(spark: SparkSession, name: str, year: int, month: int) -> None:
    """Remove every record whose pickup falls in (year, month): one partition drop."""
    drop_partitions(spark, name, [{"pickup_yy": year, "pickup_mm": month}])


def append_month(spark: SparkSession, files: DataFrame, name: str, year: int, month: int) -> None:
    """Append every line of the files of (year, month), unfiltered; nothing is rewritten."""
    lines = batch_positions(files_of_months(files, year, [month]))
    append_rows(store_rows(lines, "file"), name)


@dataclass
class ReloadResult:
    months: list[int]
    report: DataFrame
    quarantine: DataFrame | None = None


def reload_year(spark: SparkSession, files: DataFrame, namespace: str, table: str, year: int, *,
                location: str | None = None, months: list[int] | None = None) -> ReloadResult:
    """Replace a year's records month by month from monthly files (``keep`` mode).

    ``months`` defaults to the months that have lines; pass the result of
    ``months_in_folder`` so that an empty delivered file clears its month.
    """
    name = create_store(spark, namespace, table, location)
    months = available_months(files, year) if months is None else months
    if not months:
        return ReloadResult(months, store_counts(spark, name, year))
    work = location or run_folder(spark, "reload_year")
    in_loaded = (F.col("pickup_yy") == year) & F.col("pickup_mm").isin(months)
    to_months = in_loaded & (F.col("pickup_mm") <= F.col("file_mm"))
    chosen = files_of_months(files, year, months)
    staged, full = _stage_incoming(chosen, chosen.count(), to_months, f"{work}/staging/{unique_name('run')}")
    elsewhere = staged.where(~F.coalesce(in_loaded, F.lit(False)))
    _publish_months(spark, staged.where(to_months), name, year, months, full)
    append_rows(elsewhere, name)
    return ReloadResult(months, store_counts(spark, name, year))


FILE_INFO = ("file_name", "file_row", "file_yy", "file_mm")


def _stage_incoming(chosen: DataFrame, lines: int, to_months: Column, path: str) -> tuple[DataFrame, set[int]]:
    """Write the ``chosen`` lines once, with the store's columns, their file and batch
    position, and check that all ``lines`` delivered are there.

    Also returns the pickup months of the lines that ``to_months`` holds for.
    Publishing and appending read this copy, so lines are numbered once per run.
    It has no partitions: their sort would need its memory in the same task as the
    sort for the numbers.
    """
    staged = write_parquet(store_rows(batch_positions(chosen), "file", FILE_INFO), path)
    counts = staged.groupBy(F.when(to_months, F.col("pickup_mm")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    found = {r.month: r.n for r in counts.collect()}
    if sum(found.values()) != lines:
        raise RuntimeError("staged lines differ from the incoming lines; nothing was published")
    return staged, found.keys() - {None}


def _publish_months(spark: SparkSession, rows: DataFrame, name: str, year: int, months: list[int],
                    full: set[int]) -> None:
    """Replace all months with their staged ``rows`` in one write, and drop those not in ``full``, left empty."""
    if full:
        overwrite_partitions(rows, name)
    drop_partitions(spark, name, [{"pickup_yy": year, "pickup_mm": m} for m in months if m not in full])


def _progress_path(state_dir: str) -> str:
    return f"{state_dir}/published"


PROGRESS = "yy int, mm int, delivery string, published_at timestamp_ntz"


def published_months(spark: SparkSession, state_dir: str, year: int) -> dict[int, str]:
    """Months of ``year`` a strict reload recorded as published in ``state_dir``, each with
    the digest of the delivery that was published last."""
    try:
        df = spark.read.schema(PROGRESS).json(_progress_path(state_dir))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    last = df.where(F.col("yy") == year).groupBy("mm").agg(F.max_by("delivery", "published_at").alias("delivery"))
    return {r.mm: r.delivery for r in last.collect()}


def _deliveries(lines: DataFrame, months: list[int]) -> tuple[DataFrame, Observation]:
    """``lines``, observed for a digest of each month's delivered lines: their number and the sum of their hashes.

    The digests are there once the returned lines were written, under the month's
    number. The hash passes over nulls, so it also takes whether each value is null.
    """
    values = [F.col(c) for c in ("file_name", "file_row", *TRIP_COLS)]
    line = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(20,0)")
    of_month = {m: F.when(F.col("file_mm") == m, F.col("_line")) for m in months}
    digests = [F.when(F.count(h) == 0, "0").otherwise(F.concat_ws(":", F.count(h), F.sum(h))).alias(str(m))
               for m, h in of_month.items()]
    seen = Observation()
    return lines.withColumn("_line", line).observe(seen, F.count(F.lit(1)).alias("lines"), *digests).drop("_line"), seen


def reload_year_strict(spark: SparkSession, files: DataFrame, namespace: str, table: str,
                       year: int, state_dir: str, *, location: str | None = None,
                       max_months: int | None = None, months: list[int] | None = None) -> ReloadResult:
    """Idempotent, resumable reload that diverts lines not dated in their file's month.

    A first pass writes the quarantine and takes a digest of each month's delivered
    lines. The lines of the months to load are staged and checked before anything is
    published, and all these months are published in one write. Each is then recorded
    under ``state_dir`` with its digest. A later run with the same ``state_dir`` skips
    months whose delivery is the recorded one, so a stopped run resumes without loss or
    duplicates, and loads corrected and late files. ``max_months`` publishes at most
    that many months per run. Without any available month the store stays as it is.
    """
    name = create_store(spark, namespace, table, location)
    months = available_months(files, year) if months is None else months
    run = unique_name("run")
    pick = month_index(F.col("pickup_yy"), F.col("pickup_mm"))
    named = month_index(F.col("file_yy"), F.col("file_mm"))
    good = F.coalesce(pick == named, F.lit(False))
    lines, seen = _deliveries(store_rows(files_of_months(files, year, months), "file", FILE_INFO), months)
    quarantine = write_parquet(
        lines.where(~good).select(*TRIP_COLS, "file_name", "file_row",
                                  F.when(F.col("tpep_pickup_datetime").isNull(), "null_pickup")
                                   .when(pick < named, "before_file_month")
                                   .otherwise("after_file_month").alias("reason")),
        f"{state_dir}/quarantine/{run}")
    delivered = {m: seen.get[str(m)] for m in months}

    done_before = published_months(spark, state_dir, year)
    todo = [m for m in months if done_before.get(m) != delivered[m]]

    todo = todo[:max_months]
    if todo:
        number = sum(int(delivered[m].partition(":")[0]) for m in todo)
        staged, full = _stage_incoming(files_of_months(files, year, todo), number, good, f"{state_dir}/staging/{run}")
        _publish_months(spark, staged.where(good), name, year, todo, full)
        now = dt.datetime.now()
        rows = spark.createDataFrame([(year, m, delivered[m], now) for m in todo], PROGRESS)
        rows.coalesce(1).write.mode("append").json(_progress_path(state_dir))
    return ReloadResult(months, store_counts(spark, name, year), quarantine)


def with_redeliveries(files: DataFrame, late: DataFrame) -> DataFrame:
    """All lines as they stand after ``late`` files arrived: a file replaces the whole
    earlier file of its name, or is added."""
    return files.join(late.select("file_name").distinct(), "file_name", "left_anti").unionByName(late)


def redelivery_changes(files: DataFrame, late: DataFrame) -> DataFrame:
    """Trips whose lines differ between a redelivered file and the earlier file of its name.

    ``changed_columns`` names the columns whose distinct values differ. Repeated
    lines are counted per distinct line first, so only those meet in one place.
    """
    earlier = files.join(late.select("file_name").distinct(), "file_name", "left_semi")
    sides = (earlier.select("file_name", *TRIP_COLS, F.lit(1).alias("old"), F.lit(0).alias("new"))
             .unionByName(late.select("file_name", *TRIP_COLS, F.lit(0).alias("old"), F.lit(1).alias("new"))))
    lines = sides.groupBy("file_name", *TRIP_COLS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    others = [c for c in TRIP_COLS if c != "trip_id"]
    values = lambda side, c: F.array_sort(F.collect_set(F.when(F.col(side) > 0, F.struct(c))))
    trips = lines.groupBy("file_name", "trip_id").agg(
        F.sum("old").alias("old_lines"), F.sum("new").alias("new_lines"), F.max(F.col("old") != F.col("new")).alias("differs"),
        F.array_compact(F.array(*[F.when(values("old", c) != values("new", c), c) for c in others])).alias("columns"))
    change = (F.when(F.col("old_lines") == 0, "added").when(F.col("new_lines") == 0, "withdrawn").otherwise("changed"))
    return trips.where("differs").select(
        "file_name", "trip_id", change.alias("change"), "old_lines", "new_lines",
        F.when(change == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def _after_reload(store: DataFrame, files: DataFrame, year: int) -> DataFrame:
    """Pickup, origin and file month of every record a ``keep``-mode reload would leave."""
    months = available_months(files, year)
    pick = _pickup()
    in_loaded = F.coalesce((F.year(pick) == year) & F.month(pick).isin(months), F.lit(False))
    none = F.lit(None).cast("int")
    kept = store.where(~in_loaded).select(pick.alias("p"), F.lit("store").alias("origin"),
                                          none.alias("batch_yy"), none.alias("batch_mm"))
    loaded = files_of_months(files, year, months).where(~(in_loaded & (F.month(pick) > F.col("file_mm"))))
    return kept.unionByName(loaded.select(pick.alias("p"), F.lit("file").alias("origin"),
                                          F.col("file_yy").cast("int").alias("batch_yy"),
                                          F.col("file_mm").cast("int").alias("batch_mm")))


def store_month_audit(store: DataFrame, files: DataFrame, year: int) -> DataFrame:
    """Records per pickup month, origin and file month that a ``keep``-mode reload of
    ``year`` would leave in the store; nothing is written."""
    return (_after_reload(store, files, year)
            .groupBy(F.year("p").alias("yy"), F.month("p").alias("mm"), "origin", "batch_yy", "batch_mm")
            .agg(F.count(F.lit(1)).alias("records")))


def reload_preview(store: DataFrame, files: DataFrame, year: int) -> DataFrame:
    """What a ``keep``-mode reload of ``year`` would change, without writing anything.

    One row per pickup (year, month) whose record count the reload changes,
    with the counts before and after; undated records form the (null, null) row.
    """
    def per_month(df: DataFrame, out: str) -> DataFrame:
        return (df.groupBy(F.year("p").alias("yy"), F.month("p").alias("mm"))
                  .agg(F.count(F.lit(1)).alias(out)))

    before = per_month(store.select(_pickup().alias("p")), "records_before")
    after = per_month(_after_reload(store, files, year), "records_after").withColumnsRenamed({"yy": "a_yy", "mm": "a_mm"})
    cond = F.col("yy").eqNullSafe(F.col("a_yy")) & F.col("mm").eqNullSafe(F.col("a_mm"))
    both = before.join(after, cond, "full_outer")
    return (both.select(F.coalesce("yy", "a_yy").alias("yy"), F.coalesce("mm", "a_mm").alias("mm"),
                        F.coalesce("records_before", F.lit(0)).alias("records_before"),
                        F.coalesce("records_after", F.lit(0)).alias("records_after"))
                .where(F.col("records_before") != F.col("records_after")))


# ---- query entry points ------------------------------------------------------

def _seeded_store(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str, str]:
    location = run_folder(spark, job)
    namespace = unique_name("trips")
    name = create_store(spark, namespace, "trip_store", location)
    seed_store(trip_store(spark, data_dir), name)
    return namespace, "trip_store", location


def read_trip_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files(spark, data_dir)


def first_rows_per_file_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rows(trip_files(spark, data_dir), 5)


def pickup_year_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_year_month(trip_files(spark, data_dir))


def stray_trip_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stray_lines(trip_files(spark, data_dir))


def trip_batch_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_positions(trip_files(spark, data_dir)).select(
        "file_name", "file_row", "trip_id", F.col("file_yy").alias("batch_yy"),
        F.col("file_mm").alias("batch_mm"), "batch_index")


def trips_of_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_of_year(trip_store(spark, data_dir), YEAR)


def monthly_trip_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(trip_store(spark, data_dir), YEAR)


def scan_available_months_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanned_files(trip_files(spark, data_dir), YEAR)


def delete_trip_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ns, table, _ = _seeded_store(spark, data_dir, "delete_trip_month")
    delete_month(spark, f"{ns}.{table}", YEAR, 3)
    return read_store(spark, f"{ns}.{table}")


def append_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ns, table, _ = _seeded_store(spark, data_dir, "append_trips")
    name = f"{ns}.{table}"
    append_month(spark, trip_files(spark, data_dir), name, YEAR, 1)
    return spark.table(name).select(*TRIP_COLS, "origin",
                                    F.when(F.col("origin") == "store", F.col("batch_index"))
                                     .alias("batch_index"))


def load_month_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "load_month_sample")
    ns = unique_name("trips")
    ensure_namespace(spark, ns, location)
    sample = first_rows(files_of_months(trip_files(spark, data_dir), YEAR, [8]), 10)
    name = f"{ns}.yellow_trip"
    replace_table(sample.select(*TRIP_COLS), name)
    return trips_of_year(spark.table(name), YEAR).select(*TRIP_COLS)


def reload_year_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_preview(trip_store(spark, data_dir), trip_files(spark, data_dir), YEAR)


def trip_store_month_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_month_audit(trip_store(spark, data_dir), trip_files(spark, data_dir), YEAR)


def redelivery_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivery_changes(trip_files(spark, data_dir), read_table(spark, data_dir, "trip_redeliveries"))


def reload_year_redelivery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after a strict reload and a second one over corrected and late files."""
    ns, table, location = _seeded_store(spark, data_dir, "reload_year_redelivery")
    files, state = trip_files(spark, data_dir), f"{location}/state"
    reload_year_strict(spark, files, ns, table, YEAR, state, location=location)
    files = with_redeliveries(files, read_table(spark, data_dir, "trip_redeliveries"))
    reload_year_strict(spark, files, ns, table, YEAR, state, location=location)
    return spark.table(f"{ns}.{table}").select(*TRIP_COLS)


def reload_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ns, table, location = _seeded_store(spark, data_dir, "reload_year")
    return reload_year(spark, trip_files(spark, data_dir), ns, table, YEAR, location=location).report


def reload_year_rerun_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ns, table, location = _seeded_store(spark, data_dir, "reload_year_rerun")
    files = trip_files(spark, data_dir)
    reload_year(spark, files, ns, table, YEAR, location=location)
    return reload_year(spark, files, ns, table, YEAR, location=location).report


def reload_year_strict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ns, table, location = _seeded_store(spark, data_dir, "reload_year_strict")
    return reload_year_strict(spark, trip_files(spark, data_dir), ns, table, YEAR,
                              f"{location}/state", location=location).report


def reload_year_resume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A strict reload stopped after three months, then resumed from its recorded state."""
    ns, table, location = _seeded_store(spark, data_dir, "reload_year_resume")
    files = trip_files(spark, data_dir)
    state = f"{location}/state"
    reload_year_strict(spark, files, ns, table, YEAR, state, location=location, max_months=3)
    reload_year_strict(spark, files, ns, table, YEAR, state, location=location)
    return spark.table(f"{ns}.{table}").select(*TRIP_COLS)

