"""Incremental ingest of landed deliveries with Structured Streaming.

Deliveries land as files (Parquet or JSON lines) with the feed schema.  The
stream reads them in arrival order and, in each micro-batch:

1. keeps one row per review id, from its earliest fetch in the batch;
2. drops ids already known: the history table itself plus any extra known
   ids (such as the legacy backfill), matched by id only;
3. enriches the low-rated ones from the model-call ledger;
4. appends them to the month-partitioned history.

The history table is the dedupe state.  Because step 2 reads it, a batch
that is replayed after a failure (or a delivery landed twice) adds nothing,
and the checkpoint makes a restart resume at the first unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S
from revlens.operators import feed as FD
from revlens.plans.daily import enrich_new_rows
from revlens.sources import sinks


def read_deliveries(spark: SparkSession, landing_path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed deliveries with the declared feed schema."""
    reader = spark.readStream.schema(S.FEED).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_path)


def _stored_ids(spark: SparkSession, history_path: str) -> DataFrame | None:
    try:
        return sinks.read_store(spark, history_path).select("review_id")
    except Exception as exc:  # no file appended yet: nothing is stored
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


def new_in_batch(batch: DataFrame, known_ids: DataFrame | None) -> DataFrame:
    """First-fetch rows of the batch whose id is not among ``known_ids``.

    Known ids are scanned (one column) and semi-joined with the batch's ids
    first, so that only ids of the batch reach the final join.
    """
    first = FD.first_delivery(batch)
    if known_ids is None:
        return first
    ids = first.select(F.col("reviewId").alias("_bid"))
    seen = known_ids.join(ids, F.col("review_id") == F.col("_bid"), "left_semi").select(
        F.col("review_id").alias("_sid"))
    return first.join(seen, F.col("reviewId") == F.col("_sid"), "left_anti")


def ingest_batch(batch: DataFrame, history_path: str, calls: DataFrame,
                 extra_known: DataFrame | None = None) -> int:
    """Store the new reviews of one micro-batch; returns the rows appended."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        known = _stored_ids(spark, history_path)
        if extra_known is not None:
            extra = extra_known.select("review_id")
            known = extra if known is None else known.unionByName(extra)
        rows = enrich_new_rows(new_in_batch(batch, known), calls).persist()
        try:
            return sinks.append_reviews(rows, history_path)
        finally:
            rows.unpersist()
    finally:
        batch.unpersist()


def start_incremental_ingest(spark: SparkSession, landing_path: str, history_path: str,
                             checkpoint_path: str, calls: DataFrame,
                             extra_known: DataFrame | None = None, fmt: str = "parquet",
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery.

    With ``available_now`` the query processes what has landed and stops,
    which is how a scheduled daily run uses it.
    """
    def process(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(batch_df, history_path, calls, extra_known)

    writer = (read_deliveries(spark, landing_path, fmt, max_files_per_trigger)
              .writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
