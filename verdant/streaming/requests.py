"""Validate and score scoring requests as they arrive.

Validation and scoring are the batch rules applied to each micro-batch, so
streaming and batch results are the same rows. One query parses each body and
writes the checked request; the queries behind it (scores, accepted requests,
quarantine) read that copy. Each has its own checkpoint and writes through the
Parquet file sink, whose commit log makes every file exactly-once across
restarts. The queries behind also read only files in the first one's log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.plans.scoring import encoded_requests, score, validate
from verdant.sources.schemas import DURATION_REQUESTS
from verdant.streaming.sources import file_stream, table_files

REQUEST_COLUMNS = ("request_id", "received_at", "source", "body", "status", "errors")


@dataclass
class StreamOutputs:
    queries: list[StreamingQuery]
    paths: dict[str, str]

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()


def _sink(df: DataFrame, out_dir: str, name: str, until_done: bool) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}")
         .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
    w = w.trigger(availableNow=True) if until_done else w.trigger(processingTime="10 seconds")
    return w.start()


def _route(arriving: DataFrame, out_dir: str, until_done: bool,
           routes: dict[str, Callable[[DataFrame], DataFrame]]) -> StreamOutputs:
    """Write checked requests once and start a query per route that reads them.

    What has arrived is checked before the routes start: they need the folder,
    and a run until done must find all its rows there.
    """
    validated = validate(arriving)
    checked = _sink(validated, out_dir, "checked", until_done)
    if until_done:
        checked.awaitTermination()
    else:
        checked.processAllAvailable()
    copy = file_stream(arriving.sparkSession, f"{out_dir}/checked", validated.schema)
    return StreamOutputs([checked, *[_sink(route(copy), out_dir, name, until_done) for name, route in routes.items()]],
                         {name: f"{out_dir}/{name}" for name in routes})


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == "valid").select(*REQUEST_COLUMNS)


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") != "valid").select(*REQUEST_COLUMNS)


def request_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    return file_stream(spark, folder, DURATION_REQUESTS, pattern=pattern)


def start_validation(spark: SparkSession, folder: str, out_dir: str, *, pattern: str = "*.parquet",
                     until_done: bool = True) -> StreamOutputs:
    """Route arriving requests: valid ones to ``accepted``, the rest to ``quarantine`` with reasons."""
    return _route(request_stream(spark, folder, pattern), out_dir, until_done,
                  {"accepted": _accepted, "quarantine": _rejected})


def start_scoring(spark: SparkSession, folder: str, model_path: str, out_dir: str, *,
                  pattern: str = "*.parquet", until_done: bool = True) -> StreamOutputs:
    """Score arriving valid requests with the saved model; quarantine the others."""
    model = PipelineModel.load(model_path)
    return _route(request_stream(spark, folder, pattern), out_dir, until_done,
                  {"scores": lambda checked: score(encoded_requests(checked), model), "quarantine": _rejected})


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a file sink has committed so far (an empty frame before its first commit)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


REQUEST_OUT = ("request_id bigint, received_at timestamp_ntz, source string, body string, "
               "status string, errors array<string>")
SCORE_OUT = "request_id bigint, received_at timestamp_ntz, duration double"


def validated_so_far(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    acc = read_sink(spark, out.paths["accepted"], REQUEST_OUT)
    rej = read_sink(spark, out.paths["quarantine"], REQUEST_OUT)
    return acc.unionByName(rej).select("request_id", "received_at", "status", "errors")


def scores_so_far(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    return read_sink(spark, out.paths["scores"], SCORE_OUT)


# Query entry points: the raw request table's files are the arriving files.

def request_stream_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from verdant.workspace import run_folder
    files = table_files(spark, f"{data_dir}/duration_requests.parquet")
    out = start_validation(spark, files["folder"], run_folder(spark, "request_stream_validation"),
                           pattern=files["pattern"])
    out.wait()
    return validated_so_far(spark, out)


def score_requests_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from verdant.plans.scoring import fit_duration_model, rides
    from verdant.workspace import run_folder
    work = run_folder(spark, "score_requests_stream")
    fit_duration_model(rides(spark, data_dir), f"{work}/model")
    files = table_files(spark, f"{data_dir}/duration_requests.parquet")
    out = start_scoring(spark, files["folder"], f"{work}/model", work, pattern=files["pattern"])
    out.wait()
    return scores_so_far(spark, out)
