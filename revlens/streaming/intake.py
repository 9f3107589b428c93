"""Streaming intake statistics: each review counted once, at its first fetch.

Two chained streams:

* the *first-seen log* stream reads landed deliveries and appends, per
  micro-batch, the earliest row of every review id not logged before (an
  anti-join against the log itself, so replays add nothing);
* aggregate streams read the log as a file stream and keep running counts
  in the state store, publishing each trigger's complete result as a new
  version of a result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import sentiment
from revlens.operators import feed as FD
from revlens.sources import sinks
from revlens.streaming.ingest import new_in_batch, read_deliveries

# One row per review id: the fields of its earliest fetch.
FIRST_SEEN = T.StructType([
    T.StructField("reviewId", T.StringType()), T.StructField("app_id", T.StringType()),
    T.StructField("score", T.IntegerType()), T.StructField("at", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def _logged_ids(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(FIRST_SEEN).parquet(log_path).select(F.col("reviewId").alias("review_id"))
    except Exception as exc:  # the log is created by the first non-empty batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def start_first_seen_log(spark: SparkSession, landing_path: str, log_path: str, checkpoint_path: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """Stream landed deliveries into the first-seen log (exactly once per id)."""
    def process(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_df.persist()
        try:
            new = new_in_batch(batch, _logged_ids(batch.sparkSession, log_path))
            new.select(*FIRST_SEEN.fieldNames()).write.mode("append").parquet(log_path)
        finally:
            batch.unpersist()

    return (read_deliveries(spark, landing_path, fmt, max_files_per_trigger)
            .writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def sentiment_counts(first_seen: DataFrame) -> DataFrame:
    """New reviews per app, review day and sentiment."""
    return (first_seen.groupBy("app_id", F.to_date("at").alias("day"),
                               sentiment("score").alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def daily_intake(first_seen: DataFrame) -> DataFrame:
    """New reviews, mean score and low-rated count per app and one-day fetch window."""
    return (first_seen.groupBy("app_id", F.window("fetched_at", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("new_reviews"), F.avg("score").alias("mean_score"),
                 F.count_if(F.col("score") <= 3).alias("low_rated"))
            .select("app_id", F.col("w.start").alias("window_start"), "new_reviews", "mean_score",
                    "low_rated"))


def start_aggregate(spark: SparkSession, log_path: str, result_path: str, checkpoint_path: str,
                    aggregate) -> object:
    """Run ``aggregate`` as a streaming aggregation over the first-seen log.

    Each trigger's complete result is written as a version of the
    result table (see :func:`revlens.sources.sinks.read_latest_version`).
    """
    def publish(result: DataFrame, batch_id: int) -> None:
        sinks.write_version(result, result_path, batch_id)

    stream = spark.readStream.schema(FIRST_SEEN).parquet(log_path)
    return (aggregate(stream).writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


SENTIMENT_COUNTS = T.StructType([
    T.StructField("app_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("sentiment", T.StringType()), T.StructField("reviews", T.LongType()),
])
DAILY_INTAKE = T.StructType([
    T.StructField("app_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("new_reviews", T.LongType()), T.StructField("mean_score", T.DoubleType()),
    T.StructField("low_rated", T.LongType()),
])


def first_fetch_rows(feed: DataFrame) -> DataFrame:
    """Batch equivalent of the first-seen log, for checks and backfills."""
    return FD.first_delivery(feed).select(*FIRST_SEEN.fieldNames())
