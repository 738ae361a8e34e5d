"""Count cells from the lines of delivered species-by-sample matrices.

Each file is a wide CSV without quotes: a header of sample ids, then one line
per species. Lines meet their file's header in a join, so neither the order of
lines nor the size of a file matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.tables import write_parquet
from verdant.plans.labelling import metadata
from verdant.plans.models import candidate_list_job
from verdant.sources.readers import read_table
from verdant.workspace import run_folder

_WHOLE = r"^\s*([0-9]+)(\.0+)?\s*$"


def _with_header(lines: DataFrame) -> DataFrame:
    """Lines below the header, split into ``fields``, with the fields of their file's ``header``, if any."""
    split = lines.select("file_name", "line_no", F.when(F.col("line") != "", F.split("line", ",")).alias("fields"))
    headers = split.where("line_no = 0").select("file_name", F.col("fields").alias("header"))
    return split.where("line_no > 0 and fields is not null").join(headers, "file_name", "left")


def matrix_cells(lines: DataFrame) -> DataFrame:
    """One count cell per species line and header sample; a field that is no whole number counts as null."""
    fitting = _with_header(lines).where(F.size("fields") <= F.size("header"))
    samples = F.slice("header", 2, F.size("header"))
    cells = F.transform(samples, lambda sample, i: F.struct(
        sample.alias("sample_id"), F.get(F.col("fields"), i + 1).alias("field")))
    return (fitting.select(F.col("fields")[0].alias("feature"), F.explode(cells).alias("cell"))
            .select("cell.sample_id", "feature",
                    F.regexp_extract("cell.field", _WHOLE, 1).try_cast("bigint").alias("n")))


def misfit_lines(lines: DataFrame) -> DataFrame:
    """Lines whose number of fields isn't their header's, and lines of files without a header."""
    found = _with_header(lines)
    fields, header = F.size("fields"), F.size("header")
    problem = (F.when(F.col("header").isNull(), "no_header").when(fields > header, "too_many_fields")
               .when(fields < header, "too_few_fields"))
    return found.select("file_name", "line_no", problem.alias("problem")).where("problem is not null")


def spread_lines(lines: DataFrame) -> DataFrame:
    """``lines`` dealt out evenly to at least as many tasks as run at once.

    A line makes a cell for each sample, so few lines are much work, and a Parquet
    file often holds them in one row group, which one task reads however many are planned.
    """
    return lines.repartition(max(lines.rdd.getNumPartitions(), 4 * lines.sparkSession.sparkContext.defaultParallelism))


def load_matrices_job(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the cells and the lines that don't fit their header; returns the written cells."""
    lines = spread_lines(lines)
    out = out_dir or run_folder(lines.sparkSession, "count_matrices")
    write_parquet(misfit_lines(lines), f"{out}/misfit_lines")
    return write_parquet(matrix_cells(lines), f"{out}/cells")


def load_count_matrices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_matrices_job(read_table(spark, data_dir, "count_matrices"))


def candidates_from_matrix_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_list_job(metadata(spark, data_dir), load_count_matrices_query(spark, data_dir))
