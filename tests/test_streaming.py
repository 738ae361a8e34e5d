import os

from pyspark.sql import functions as F

from tests.oracle import norm
from verdant.sources.readers import read_table
from verdant.streaming import trips as ST


def _deliver(df, folder, parts, key):
    """Write ``df`` as ``parts`` files into ``folder``, one file per key range."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return [os.path.join(folder, f"part-{i:03d}") for i in range(parts)]


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_month_counts_survive_restart(spark, data_dir, tmp_path):
    files = read_table(spark, data_dir, "trip_files")
    parts = _deliver(files, str(tmp_path / "staged"), 4, "trip_id")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    counts, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), inbox / f"{i:03d}-{f}")
        if i in (0, 2):
            ST.start_month_counts(spark, str(inbox), counts, ckpt).awaitTermination()
    ST.start_month_counts(spark, str(inbox), counts, ckpt).awaitTermination()
    got = ST.current_counts(spark, counts)
    pick = F.col("tpep_pickup_datetime")
    want = files.groupBy(F.year(pick).alias("yy"), F.month(pick).alias("mm")).agg(
        F.count(F.lit(1)).alias("records"))
    assert _rows(got) == _rows(want)
