import os

from pyspark.sql import functions as F

from verdant.plans import features as FT
from verdant.sources import schemas
from verdant.sources.readers import read_csv, read_file_drop, read_table


def _as_text(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_csv_round_trip_with_declared_schema(spark, data_dir, tmp_path):
    meta = read_table(spark, data_dir, "sample_metadata")
    path = str(tmp_path / "meta_csv")
    meta.write.option("header", True).csv(path)
    back = read_csv(spark, path, schemas.SAMPLE_METADATA, strict=False)
    assert back.schema == schemas.SAMPLE_METADATA
    assert len(back.collect()) == meta.count()
    assert _as_text(back.select("sample_id", "sample_type").collect()) == \
        _as_text(meta.select("sample_id", "sample_type").collect())


def test_file_drop_keeps_names_and_positions(spark, data_dir, tmp_path):
    files = read_table(spark, data_dir, "trip_files")
    names = [r.file_name for r in files.select("file_name").distinct().orderBy("file_name").limit(3).collect()]
    for name in names:
        (files.where(F.col("file_name") == name).orderBy("file_row").drop("file_name", "file_row")
              .coalesce(1).write.parquet(str(tmp_path / name)))
    paths = [os.path.join(str(tmp_path / n), f) for n in names
             for f in os.listdir(tmp_path / n) if f.endswith(".parquet")]
    read = read_file_drop(spark, paths, schemas.TRIP_COLUMNS)
    got = {(r.trip_id, r.file_row) for r in read.select("trip_id", "file_row").collect()}
    want = {(r.trip_id, r.file_row) for r in files.where(F.col("file_name").isin(names)).collect()}
    assert got == want
    assert read.select("file_name").distinct().count() == len(names)


def test_wide_matrix_to_cells(spark):
    # A small made-up matrix: species as rows, samples as columns, blank first header.
    wide = spark.createDataFrame([("BACT_01", 4, 0, 7), ("BACT_02", 1, 3, 2), ("OTHER", 9, 9, 9)],
                                 "_c0 string, S1 int, S2 int, S9 int")
    cells = FT.wide_matrix_cells(wide)
    got = {(r.sample_id, r.feature): r.n for r in cells.collect()}
    assert got[("S1", "BACT_01")] == 4 and got[("S2", "BACT_02")] == 3 and len(got) == 9
    piv = {r.sample_id: r.counts for r in FT.pivot_counts(FT.bacterial_cells(cells)).collect()}
    assert piv["S1"] == {"BACT_01": 4, "BACT_02": 1} and piv["S2"] == {"BACT_01": 0, "BACT_02": 3}
