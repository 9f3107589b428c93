"""The daily ingest run and the other jobs that write to the store.

A daily run takes the day's deliveries, keeps the newest reviews of each
delivery, drops the ones already stored, enriches the low-rated ones from
the model-call ledger, appends them to the month-partitioned history and
then upserts the freshness marker.  New rows are staged once, so the count,
the append and the returned result all read the same files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import enrichment as E
from revlens.operators import feed as FD
from revlens.operators import legacy as L
from revlens.operators import scorecards as SC
from revlens.schema import HISTORY, HISTORY_COLUMNS
from revlens.sources import sinks


def known_pairs(history: DataFrame, backfill: DataFrame) -> DataFrame:
    """(review_id, user_name) pairs of stored and legacy reviews ('empty' names are null)."""
    legacy = backfill.select(F.col("reviewId").alias("review_id"),
                             F.nullif(F.col("userName"), F.lit("empty")).alias("user_name"))
    return history.select("review_id", "user_name").unionByName(legacy)


def fetched_on(feed: DataFrame, run_date) -> DataFrame:
    """Deliveries fetched on one day."""
    run_date = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    lo = _dt.datetime.combine(run_date, _dt.time(0, 0))
    return feed.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(lo + _dt.timedelta(days=1))))


def daily_batch(feed: DataFrame, run_date, n: int = 5000) -> DataFrame:
    """Deliveries fetched on ``run_date``, newest ``n`` rows of each."""
    return FD.newest_per_delivery(fetched_on(feed, run_date), n)


def enrich_new_rows(new_feed_rows: DataFrame, calls: DataFrame, max_score: int = 3) -> DataFrame:
    """Stored-shape rows with translation and topic for the low-rated ones.

    The ledger is first narrowed to the reviews being enriched, so the
    per-review replay only touches this batch's calls.
    """
    rows = FD.to_history_rows(new_feed_rows)
    wanted = rows.where(F.col("score") <= max_score).select(F.col("review_id").alias("_rid")).distinct()
    batch_calls = calls.join(wanted, F.col("review_id") == F.col("_rid"), "left_semi")
    enriched = E.attach_enrichment(rows.drop("content_english", "topic"),
                                   E.enrichment_outcomes(batch_calls), max_score=max_score,
                                   missing="fallback")
    return enriched.select(*HISTORY_COLUMNS)


def daily_ingest(feed: DataFrame, history: DataFrame, backfill: DataFrame, calls: DataFrame,
                 run_date="2024-05-01", n: int = 5000, match: str = "id_and_name") -> DataFrame:
    """New, enriched rows of one daily run (what the run appends), not yet written.

    With ``match="id"`` a review is new if its id was never stored, and it comes
    once.  The default also drops reviews that share a display name with a
    re-fetched one.
    """
    batch, known = daily_batch(feed, run_date, n), known_pairs(history, backfill)
    if match == "id":
        new = FD.first_delivery(FD.new_review_filter_by_id(batch, known))
    elif match == "id_and_name":
        new = FD.new_review_filter(batch, known)
    else:
        raise ValueError(f"unknown match {match!r}")
    return enrich_new_rows(new, calls)


def batch_markers(batch: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Freshness rows for the apps of a batch."""
    return SC.refresh_marker(batch, offset_hours)


def run_daily_ingest(spark, feed: DataFrame, history_path: str, backfill: DataFrame, calls: DataFrame,
                     freshness_path: str, work_dir: str, run_date="2024-05-01", n: int = 5000,
                     max_records_per_file: int | None = None, match: str = "id_and_name") -> DataFrame:
    """Run one day: stage new rows, append them to the history, then upsert the marker.

    Returns the staged new rows.  Running the same day again finds every row
    already stored and appends nothing; the marker is still refreshed.
    """
    history = sinks.read_store(spark, history_path)
    new_rows = sinks.stage(daily_ingest(feed, history, backfill, calls, run_date, n, match), f"{work_dir}/new_rows/{uuid.uuid4().hex}")
    sinks.append_reviews(new_rows, history_path, max_records_per_file)
    sinks.upsert_freshness(batch_markers(fetched_on(feed, run_date)), freshness_path)
    return new_rows


def unseen_first_rows(feed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """One stored-shape row per review id never stored, from its earliest fetch."""
    unseen = FD.new_review_filter_by_id(feed, known_ids)
    return FD.to_history_rows(FD.first_delivery(unseen))


def run_review_append(spark, new_rows: DataFrame, history_path: str, work_dir: str,
                      max_records_per_file: int | None = None) -> DataFrame:
    """Append ``new_rows`` to the history and return the history read back."""
    staged = sinks.stage(new_rows.select(*HISTORY_COLUMNS), f"{work_dir}/append/{uuid.uuid4().hex}")
    sinks.append_reviews(staged, history_path, max_records_per_file)
    return sinks.read_store(spark, history_path)


def run_backfill(spark, backfill: DataFrame, history_path: str) -> DataFrame:
    """Write legacy documents into the typed history (no de-duplication)."""
    rows = (L.backfill_to_history(backfill)
            .withColumn("app_id", F.lit(None).cast("string"))
            .select(*HISTORY_COLUMNS))
    rows.hint("rebalance", "review_month").write.mode("append").partitionBy("review_month").parquet(history_path)
    return sinks.read_store(spark, history_path)


def run_feed_validation(spark, feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Keep valid landed rows; append the rejected ones with their reason to quarantine."""
    valid, rejected = FD.feed_validate(feed)
    sinks.append_quarantine(rejected, quarantine_path)
    return valid


# Current-state table: the review columns, app and time of the latest fetch.
STATE_SCHEMA = T.StructType([f for f in HISTORY.fields if f.name != "review_month"]
                            + [T.StructField("last_fetched_at", T.TimestampNTZType())])


def run_merge_latest(spark, history: DataFrame, feed: DataFrame, state_path: str, version: int) -> DataFrame:
    """Upsert deliveries into the versioned current-state table and return the new state.

    The previous version (or, for a new table, each review's last stored
    row) is merged with the latest fetch of every review and written as a
    complete version in one commit.  Running a version again replaces it.
    """
    current = sinks.read_latest_version(spark, state_path, STATE_SCHEMA, below=version)
    if current is None:
        current = FD.history_current_state(history)
    merged = FD.merge_latest(current, feed)
    sinks.write_version(merged, state_path, version)
    return sinks.read_version(spark, state_path, STATE_SCHEMA, version)
