"""Running counts of incoming trip lines per pickup month while monthly files arrive.

The aggregation keeps one state row per (year, month), so state stays small
however many lines arrive. Each micro-batch's updated counts are appended to
the counts table tagged with the batch id; a batch replayed after a restart
writes the same rows again under the same id, and readers keep each month's
row from the latest batch, so the table never double counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.sources.schemas import TRIP_FILES
from verdant.streaming.sources import file_stream, table_files

COUNT_SCHEMA = "yy int, mm int, records bigint, batch_id bigint"

# The same result in DuckDB SQL, once every file has arrived.
MONTH_COUNTS_SQL = """
SELECT year(tpep_pickup_datetime) AS yy, month(tpep_pickup_datetime) AS mm, count(*) AS records
FROM trip_files GROUP BY 1, 2"""


def start_month_counts(spark: SparkSession, folder: str, counts_path: str, checkpoint: str, *,
                       pattern: str = "*.parquet", until_done: bool = True) -> StreamingQuery:
    lines = file_stream(spark, folder, TRIP_FILES, pattern=pattern)
    pickup = F.col("tpep_pickup_datetime")
    counts = (lines.groupBy(F.year(pickup).alias("yy"), F.month(pickup).alias("mm"))
                   .agg(F.count(F.lit(1)).alias("records")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("append").parquet(counts_path))

    w = (counts.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if until_done else w.trigger(processingTime="10 seconds")
    return w.start()


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest count of every (year, month) written so far."""
    try:
        df = spark.read.schema(COUNT_SCHEMA).parquet(counts_path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], "yy int, mm int, records bigint")
        raise
    latest = Window.partitionBy("yy", "mm").orderBy(F.col("batch_id").desc())
    return (df.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
              .select("yy", "mm", "records"))


def trip_month_stream_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip-file table's files are the arriving files."""
    from verdant.workspace import run_folder
    work = run_folder(spark, "trip_month_stream_counts")
    files = table_files(spark, f"{data_dir}/trip_files.parquet")
    q = start_month_counts(spark, files["folder"], f"{work}/counts", f"{work}/_checkpoint",
                           pattern=files["pattern"])
    q.awaitTermination()
    return current_counts(spark, f"{work}/counts")
