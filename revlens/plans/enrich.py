"""Live enrichment: ask a model about new low-rated reviews and keep its answers in the call ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import feed as FD
from revlens.operators import model_calls as M
from revlens.schema import MODEL_CALLS, STORED_CALLS
from revlens.session import new_work_dir
from revlens.sources import sinks


def append_calls(spark: SparkSession, calls: DataFrame, ledger_path: str) -> DataFrame:
    """Give new calls ids above those of the ledger, append them and return the appended rows.

    Calls that the ledger holds already, because a run was stopped after appending
    them, are left out.
    """
    ledger = sinks.read_ledger(spark, ledger_path)
    top = ledger.agg(F.coalesce(F.max("call_id"), F.lit(0))).first()[0]
    staged = sinks.stage(calls, new_work_dir(spark, "model_calls"))
    staged = staged.join(ledger, ["review_id", "task", "phase", "call_no", "requested_at"], "left_anti")
    if staged.limit(1).count():
        (staged.withColumn("call_id", F.lit(top + 1) + F.monotonically_increasing_id())
         .select(*STORED_CALLS.fieldNames()).write.mode("append").parquet(ledger_path))
    return sinks.read_ledger(spark, ledger_path).where(F.col("call_id") > top)


def run_live_enrichment(spark: SparkSession, deliveries: DataFrame, known_ids: DataFrame, ledger_path: str, journal: str,
                        backend: Callable[[], Callable], partitions: int | None = None, max_score: int = 3) -> DataFrame:
    """Call the model for low-rated new reviews and return the ledger rows that were appended.

    A review is new if its id is not in ``known_ids`` (``review_id``), and counts as
    first delivered.  Tasks for which the ledger has a call already are left out, so a
    second run makes none.  See :mod:`revlens.operators.model_calls` for backends and
    for the journal, which makes interrupted runs go on where they stopped.
    """
    first = FD.first_delivery(deliveries, ("reviewId", "content", "score")).where(F.col("score") <= max_score)
    new = FD.new_review_filter_by_id(first, known_ids).select(
        F.col("reviewId").alias("review_id"), "score", F.col("content").alias("content_original"))
    ledger = sinks.read_ledger(spark, ledger_path)
    due = M.due_requests(M.enrichment_requests(new, max_score).where("review_id IS NOT NULL"), ledger)
    return append_calls(spark, M.call_model(due, backend, journal, partitions), ledger_path).select(*MODEL_CALLS.fieldNames())
