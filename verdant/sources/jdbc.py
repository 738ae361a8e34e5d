"""Relational tables over JDBC, with filters evaluated by the database.

Connection options (URL, user, password, driver, fetch size) always come from
the caller; nothing is hard-coded. Equality filters written with the DataFrame
API are pushed into the database's WHERE clause by Spark (they show up as
``PushedFilters`` in the plan), so only matching rows cross the network. A
numeric ``partition_column`` with bounds splits the read into parallel range
queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str], *,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    return reader.load()


def read_people_named(spark: SparkSession, url: str, table: str, name: str,
                      options: dict[str, str]) -> DataFrame:
    """People rows whose name equals ``name`` exactly; the filter runs in the database."""
    return read_jdbc(spark, url, table, options).where(F.col("name") == F.lit(name)) \
        .select("id", "name", "age")


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str], *,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a database table with ``df``'s rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
