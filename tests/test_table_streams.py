"""Streams read a table alike whether it is one file or a folder of part files."""
from verdant.streaming.requests import request_stream_validation_query
from verdant.streaming.trips import trip_month_stream_counts_query


def test_part_files_give_the_same_rows(spark, data_dir, tmp_path):
    for table in ("duration_requests", "trip_files"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for query in (request_stream_validation_query, trip_month_stream_counts_query):
        one, parts = query(spark, data_dir), query(spark, str(tmp_path))
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).count() == 0
