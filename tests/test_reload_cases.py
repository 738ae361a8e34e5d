import datetime as dt

from pyspark.sql import functions as F

from verdant.plans import trips as T
from verdant.sources.schemas import TRIP_COLUMNS, TRIP_FILES, TRIP_STORE
from verdant.workspace import run_folder, unique_name


def _trip(i, day):
    ts = None if day is None else dt.datetime.fromisoformat(day)
    return [i, 1, ts, ts, 1.0, 1.0, 1.0, "N", 1, 2, 1, 10.0, 0.0, 0.0, 10.0, 0.0, 0.0]


def _frames(spark):
    # Hand-made store and monthly files: store rows 1-5 (one undated); January's file
    # holds an early line dated in February (11) and a late one from December (12);
    # February's file holds a late January line (21); March has no file, so April's
    # line (40) is never read.
    store = spark.createDataFrame(
        [_trip(1, "2023-01-10"), _trip(2, "2023-02-10"), _trip(3, "2023-04-10"),
         _trip(4, "2022-12-31"), _trip(5, None)],
        TRIP_COLUMNS).withColumn("batch_index", F.lit(0).cast("long")).select(
        *[f.name for f in TRIP_STORE.fields])
    files = spark.createDataFrame(
        [_trip(10, "2023-01-05") + ["trips_2023-01_000.parquet", 0],
         _trip(11, "2023-02-01") + ["trips_2023-01_000.parquet", 1],
         _trip(12, "2022-12-31") + ["trips_2023-01_000.parquet", 2],
         _trip(20, "2023-02-05") + ["trips_2023-02_000.parquet", 0],
         _trip(21, "2023-01-31") + ["trips_2023-02_000.parquet", 1],
         _trip(40, "2023-04-02") + ["trips_2023-04_000.parquet", 0]], TRIP_FILES)
    return store, files


def _ids(spark, name):
    return sorted(r.trip_id for r in spark.table(name).collect())


def test_keep_mode_once_and_twice(spark):
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    assert T.available_months(files, 2023) == [1, 2]
    T.reload_year(spark, files, ns, "s", 2023, location=loc)
    assert _ids(spark, name) == [3, 4, 5, 10, 12, 20, 21]
    counts = {(r.yy, r.mm): r.records for r in T.store_counts(spark, name, 2023).collect()}
    assert counts == {(2023, 1): 2, (2023, 2): 1, (2023, 4): 1}
    T.reload_year(spark, files, ns, "s", 2023, location=loc)
    assert _ids(spark, name) == [3, 4, 5, 10, 12, 12, 20, 21]


def test_strict_mode_is_idempotent_and_resumes(spark):
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    state = f"{loc}/state"
    first = T.reload_year_strict(spark, files, ns, "s", 2023, state, location=loc, max_months=1)
    assert T.published_months(spark, state, 2023).keys() == {1}
    assert sorted(r.trip_id for r in first.quarantine.collect()) == [11, 12, 21]
    T.reload_year_strict(spark, files, ns, "s", 2023, state, location=loc)
    assert _ids(spark, name) == [3, 4, 5, 10, 20]
    T.reload_year_strict(spark, files, ns, "s", 2023, f"{loc}/other-state", location=loc)
    assert _ids(spark, name) == [3, 4, 5, 10, 20]


def test_strict_mode_stages_only_the_months_it_publishes(spark):
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    state = f"{loc}/state"
    for max_months, staged in ((1, [10, 11, 12]), (None, [10, 11, 12, 20, 21]), (None, [10, 11, 12, 20, 21])):
        result = T.reload_year_strict(spark, files, ns, "s", 2023, state, location=loc, max_months=max_months)
        assert sorted(r.trip_id for r in spark.read.parquet(f"{state}/staging/*").collect()) == staged
        assert sorted(r.trip_id for r in result.quarantine.collect()) == [11, 12, 21]


def test_strict_mode_reads_its_files_four_times(spark):
    # Once each for the months, the quarantine and digests, the sizes of blocks and the numbered lines.
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def watched(trip_id):
        reads.add(int(trip_id == 10))
        return True

    T.reload_year_strict(spark, files.where(watched("trip_id")), ns, "s", 2023, f"{loc}/state", location=loc)
    assert reads.value == 4
    assert _ids(spark, name) == [3, 4, 5, 10, 20]


def test_strict_mode_loads_a_new_delivery_with_the_same_state(spark):
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    state = f"{loc}/state"
    T.reload_year_strict(spark, files, ns, "s", 2023, state, location=loc)
    late = spark.createDataFrame(  # January's file corrected, March's file late
        [_trip(13, "2023-01-06") + ["trips_2023-01_000.parquet", 0],
         _trip(30, "2023-03-02") + ["trips_2023-03_000.parquet", 0]], TRIP_FILES)
    for _ in range(2):
        T.reload_year_strict(spark, T.with_redeliveries(files, late), ns, "s", 2023, state, location=loc)
        assert _ids(spark, name) == [4, 5, 13, 20, 30, 40]


def test_strict_mode_loads_a_value_moved_between_nullable_columns(spark):
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    moved = lambda tip, tolls: files.withColumns({"tip_amount": F.lit(tip).cast("double"), "tolls_amount": F.lit(tolls).cast("double")})
    for delivered in (moved(5, None), moved(None, 5), moved(None, 5)):
        T.reload_year_strict(spark, delivered, ns, "s", 2023, f"{loc}/state", location=loc)
    loaded = spark.table(name).where(F.col("trip_id").isin(10, 20)).select("tip_amount", "tolls_amount").collect()
    assert [tuple(r) for r in loaded] == [(None, 5.0)] * 2
    assert spark.read.json(f"{loc}/state/published").count() == 4  # two months, each loaded twice
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_strict_mode_without_a_first_month_changes_nothing(spark):
    store, files = _frames(spark)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    later = files.where(~F.col("file_name").startswith("trips_2023-01"))
    result = T.reload_year_strict(spark, later, ns, "s", 2023, f"{loc}/state", location=loc)
    assert result.months == [] and result.report.count() == 3
    assert _ids(spark, name) == [1, 2, 3, 4, 5]


def test_month_audit_names_each_batch(spark):
    store, files = _frames(spark)
    got = {tuple(r) for r in T.store_month_audit(store, files, 2023).collect()}
    assert got == {(2023, 1, "file", 2023, 1, 1), (2023, 1, "file", 2023, 2, 1), (2023, 2, "file", 2023, 2, 1),
                   (2022, 12, "file", 2023, 1, 1), (2022, 12, "store", None, None, 1),
                   (2023, 4, "store", None, None, 1), (None, None, "store", None, None, 1)}


def test_preview_matches_keep_mode(spark):
    store, files = _frames(spark)
    got = {(r.yy, r.mm): (r.records_before, r.records_after)
           for r in T.reload_preview(store, files, 2023).collect()}
    assert got == {(2023, 1): (1, 2), (2022, 12): (1, 2)}


def test_empty_delivered_file_clears_its_month(spark, tmp_path):
    from verdant.sources.readers import read_file_drop
    store, files = _frames(spark)
    folder = tmp_path / "drop"
    jan = files.where(F.col("file_name").startswith("trips_2023-01")).drop("file_name", "file_row")
    jan.coalesce(1).write.parquet(str(tmp_path / "jan"))
    jan.limit(0).coalesce(1).write.parquet(str(tmp_path / "feb"))
    folder.mkdir()
    for src, name in ((tmp_path / "jan", "trips_2023-01_000.parquet"),
                      (tmp_path / "feb", "trips_2023-02_000.parquet")):
        part = next(p for p in src.iterdir() if p.name.endswith(".parquet"))
        (folder / name).write_bytes(part.read_bytes())
    months, paths = T.months_in_folder(spark, str(folder), 2023)
    assert months == [1, 2] and len(paths) == 2
    delivered = read_file_drop(spark, paths, TRIP_COLUMNS)
    loc, ns = run_folder(spark, "reload_case"), unique_name("trips")
    name = T.create_store(spark, ns, "s", loc)
    T.seed_store(store, name)
    T.reload_year(spark, delivered, ns, "s", 2023, location=loc, months=months)
    counts = {(r.yy, r.mm): r.records for r in T.store_counts(spark, name, 2023).collect()}
    assert (2023, 2) not in counts
    assert _ids(spark, name) == [3, 4, 5, 10, 12]
