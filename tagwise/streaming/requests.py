"""Tagging requests as a stream: JSON bodies in, one JSON entity list per request out.

The stream reads the request table with its declared schema. The tagger is
loaded (or fitted) once, before the stream starts, and every micro-batch is
tagged with the same batch plan as the search log
(:func:`tagwise.operators.extraction.extract_arrays`): distinct query texts
are scored once, so a hot query costs one scoring per batch however often it
arrives.

Exactly-once output without unbounded state:

* each micro-batch writes its rows to its own folder ``batch=<id>`` with
  ``overwrite``; a batch that is replayed after a failure (Spark replays the
  same offsets under the same id) replaces its own earlier output and nothing
  else;
* redelivered copies of a request may land in different batches; they carry
  the same body, so they give the same entities, and the result table keeps
  one row per ``request_id`` by a partially aggregated ``groupBy``.

No request id is kept in streaming state, so the state store does not grow
with the number of requests ever seen.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise.operators.extraction import Scorer, extract_arrays
from tagwise.operators.models import gram_scorer
from tagwise.operators.render import entities_json_column
from tagwise.plans.bayes import bayes_scorer, fit_tagger
from tagwise.plans.served import model_tag, served_model_path
from tagwise.session import checkpoint_dir, path_exists, work_path
from tagwise.sources.requests import read_requests, request_query
from tagwise.sources.tables import table_path


BatchWriter = Callable[[DataFrame, int], None]


def request_entities(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """``request_id, entities``: one JSON entity array per distinct request id.

    Copies of a request share a body, so any one body stands for the request.
    A malformed body has no query and gets ``[]``.
    """
    one = requests.groupBy("request_id").agg(F.min("body").alias("body"))
    queries = one.select("request_id", request_query(F.col("body")).alias("query"))
    arrays = extract_arrays(queries, scorer, id_col="request_id", text_col="query")
    return arrays.select("request_id", entities_json_column(F.col("entities")).alias("entities"))


def batch_writer(scorer: Scorer, output_path: str):
    """A ``foreachBatch`` function writing each micro-batch idempotently under its own id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (request_entities(batch, scorer)
         .write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch_id}"))
    return write


def timed(write: BatchWriter, timings_path: str) -> BatchWriter:
    """The same ``foreachBatch`` function, which also stores rows and seconds of each micro-batch.

    The seconds end when the micro-batch has written its output. A replayed
    micro-batch replaces its own row.
    """
    def measure(batch: DataFrame, batch_id: int) -> None:
        start = time.monotonic()
        write(batch, batch_id)
        seconds = time.monotonic() - start
        (batch.agg(F.count("*").alias("requests")).select(F.lit(batch_id).cast("long").alias("batch_id"), "requests",
                                                          F.lit(seconds).alias("seconds"))
         .write.mode("overwrite").parquet(f"{timings_path.rstrip('/')}/batch={batch_id}"))
    return measure


def batch_timings(spark: SparkSession, timings_path: str) -> DataFrame:
    """``batch_id, requests, seconds`` of every micro-batch so far."""
    schema = "batch_id bigint, requests bigint, seconds double"
    if not path_exists(spark, timings_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(timings_path).select("batch_id", "requests", "seconds")


def start_tagging_stream(spark: SparkSession, requests_path: str, scorer: Scorer, output_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None, name: str | None = None,
                         timings_path: str | None = None) -> StreamingQuery:
    """Start the stream; with no ``processing_time`` it drains what is there now and stops.

    With ``timings_path`` it also reports each micro-batch, see :func:`batch_timings`.
    """
    stream = read_requests(spark, requests_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    write = batch_writer(scorer, output_path)
    writer = (stream.writeStream.foreachBatch(timed(write, timings_path) if timings_path else write)
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def tagged_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """The stream's result table: one row per request id over every batch written so far."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], "request_id bigint, entities string")
    out = spark.read.parquet(output_path)
    return out.groupBy("request_id").agg(F.min("entities").alias("entities"))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def drain(stream: DataFrame, write: BatchWriter, checkpoint_path: str) -> None:
    """Hand every row that is there now to ``write`` in micro-batches, resuming from the checkpoint."""
    _finish(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def run_to_end(spark: SparkSession, requests_path: str, scorer: Scorer, output_path: str,
               checkpoint_path: str, max_files_per_trigger: int | None = None,
               timings_path: str | None = None) -> DataFrame:
    """Drain every request present now (resuming from the checkpoint) and return the result table."""
    _finish(start_tagging_stream(spark, requests_path, scorer, output_path, checkpoint_path,
                                 max_files_per_trigger, timings_path=timings_path))
    return tagged_requests(spark, output_path)


def served_scorer(model_path: str) -> Scorer:
    """Load the saved served tagger once and score candidates with it."""
    return gram_scorer(PipelineModel.load(model_path))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def stream_entities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag the request table as a stream with the saved served tagger."""
    checkpoint_dir(spark)
    scorer = served_scorer(served_model_path(spark, base_dir))
    root = work_path(spark, "streams", f"served-{model_tag(base_dir)}")
    return run_to_end(spark, table_path(base_dir, "entity_requests"), scorer,
                      f"{root}/output", f"{root}/checkpoint")


def stream_entities_naive_bayes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag the request table as a stream with the closed-form naive Bayes tagger, fitted once first."""
    checkpoint_dir(spark)
    scorer = bayes_scorer(fit_tagger(spark, base_dir))
    root = work_path(spark, "streams", f"naive-bayes-{model_tag(base_dir)}")
    return run_to_end(spark, table_path(base_dir, "entity_requests"), scorer,
                      f"{root}/output", f"{root}/checkpoint")
