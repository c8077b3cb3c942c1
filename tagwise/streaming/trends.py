"""Daily counts of the merchants and places that requests ask for, kept up to date by a stream.

A request counts once, by its earliest delivery, on the day it was sent. Requests
are delivered again and arrive late, in any micro-batch, so the stream remembers
which delivery of a request it has counted:

* ``requests/batch=<id>`` holds the requests that a micro-batch counted, with the
  names found in them;
* ``counts/batch=<id>`` holds by how much the micro-batch changed each day's counts.

If an earlier delivery of a counted request turns up, the names counted for it are
taken back. A micro-batch reads only what older ones wrote and overwrites its own
folders, so a batch that is replayed after a failure changes nothing.

Request ids rise with time. What is remembered is stored by ranges of ids, and a
micro-batch reads the ranges of its own requests only, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import utc_day
from tagwise.operators.extraction import Scorer, extract_arrays
from tagwise.plans.bayes import bayes_scorer, fit_tagger
from tagwise.plans.served import model_tag
from tagwise.session import checkpoint_dir, path_exists, work_path
from tagwise.sources.requests import read_requests, request_query
from tagwise.sources.tables import table_path
from tagwise.streaming.requests import drain

ID_RANGE = 1_000_000

_NAMES = "array<struct<category: string, name: string>>"
_COUNTED = (f"request_id bigint, received_at timestamp, day date, names {_NAMES}, "
            f"old_day date, old_names {_NAMES}, batch bigint, id_range bigint")
_COUNTS = "day date, category string, name string, requests bigint"


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request id, that of its earliest delivery: ``request_id, received_at, day, query``."""
    first = requests.groupBy("request_id").agg(F.min(F.struct("received_at", "sent_at", "body")).alias("first"))
    return first.select("request_id", "first.received_at", utc_day(F.col("first.sent_at")).alias("day"),
                        request_query(F.col("first.body")).alias("query"))


def with_names(deliveries: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``names``, at most one place and one merchant found in the query from neighbouring words."""
    found = extract_arrays(deliveries, scorer, id_col="request_id", bridge=False)
    names = F.transform("entities", lambda e: F.struct(e["category"].alias("category"), e["name"].alias("name")))
    return deliveries.drop("query").join(found.select("request_id", names.alias("names")), "request_id", "left")


def count_names(named: DataFrame) -> DataFrame:
    """``day, category, name, requests`` of requests with their names."""
    return named.select("day", F.inline("names")).groupBy("day", "category", "name").agg(F.count("*").alias("requests"))


def _counted_before(spark: SparkSession, path: str, batch_id: int, ranges: list[int]) -> DataFrame:
    """What was counted last for each request of some id ranges, by the micro-batches before this one."""
    table = spark.read.schema(_COUNTED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _COUNTED)
    table = table.where((F.col("batch") < batch_id) & F.col("id_range").isin(ranges))
    last = F.min_by(F.struct("received_at", "day", "names"), "received_at").alias("counted")
    return table.groupBy("request_id").agg(last)


def trend_writer(scorer: Scorer, output_path: str):
    """A ``foreachBatch`` function that adds a micro-batch to the daily counts."""
    root = output_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deliveries = first_deliveries(batch).withColumn("id_range", F.floor(F.col("request_id") / ID_RANGE))
        ranges = [r[0] for r in batch.select(F.floor(F.col("request_id") / ID_RANGE)).distinct().collect()]
        before = _counted_before(spark, f"{root}/requests", batch_id, ranges)
        fresh = deliveries.join(before, "request_id", "left").where(
            F.col("counted").isNull() | (F.col("received_at") < F.col("counted.received_at")))
        (with_names(fresh, scorer)
         .select("request_id", "received_at", "day", "names", F.col("counted.day").alias("old_day"),
                 F.col("counted.names").alias("old_names"), "id_range")
         .write.mode("overwrite").partitionBy("id_range").parquet(f"{root}/requests/batch={batch_id}"))

        counted = spark.read.schema(_COUNTED).parquet(f"{root}/requests/batch={batch_id}")
        changes = counted.select("day", F.inline("names"), F.lit(1).alias("change")).unionByName(
            counted.select(F.col("old_day").alias("day"), F.inline("old_names"), F.lit(-1).alias("change")))
        (changes.groupBy("day", "category", "name").agg(F.sum("change").alias("requests")).where("requests <> 0")
         .write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}"))
    return write


def entity_trends(spark: SparkSession, output_path: str) -> DataFrame:
    """The daily counts so far: ``day, category, name, requests``."""
    path = f"{output_path.rstrip('/')}/counts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _COUNTS)
    changes = spark.read.schema(_COUNTS).option("basePath", path).parquet(path)
    return changes.groupBy("day", "category", "name").agg(F.sum("requests").alias("requests")).where("requests > 0")


def update_trends(spark: SparkSession, requests_path: str, scorer: Scorer, output_path: str, checkpoint_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Count every request that has arrived since the last call, and return the daily counts."""
    stream = read_requests(spark, requests_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    drain(stream, trend_writer(scorer, output_path), checkpoint_path)
    return entity_trends(spark, output_path)


def stream_entity_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of the names asked for in the request table, read as a stream; the tagger is fitted once first."""
    checkpoint_dir(spark)
    scorer = bayes_scorer(fit_tagger(spark, base_dir))
    root = work_path(spark, "streams", f"trends-{model_tag(base_dir)}")
    return update_trends(spark, table_path(base_dir, "entity_requests"), scorer, f"{root}/output", f"{root}/checkpoint")
