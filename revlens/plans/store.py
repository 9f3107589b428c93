"""Upkeep of the stored history: building it from raw sources, removing repeats, compacting its files.

The history takes one writer at a time.  Each job may be stopped at any point and
run again: rows are matched by review id, and replaced months are finished from a
staged copy (see :func:`revlens.sources.sinks.rewrite_months`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import enrichment as E
from revlens.operators import feed as FD
from revlens.operators import legacy as L
from revlens.operators import model_calls as M
from revlens.operators import scorecards as SC
from revlens.plans.enrich import append_calls
from revlens.session import new_work_dir
from revlens.sources import sinks


def _add_missing(spark: SparkSession, rows: DataFrame, calls: DataFrame, history_path: str) -> None:
    """Append the rows whose id the history lacks, enriched from recorded calls where there are any."""
    stored = sinks.read_store(spark, history_path).select("review_id")
    new = rows.where("review_id IS NOT NULL").join(stored, "review_id", "left_anti")
    wanted = calls.join(new.where("score <= 3").select("review_id").distinct(), "review_id", "left_semi")
    enriched = E.attach_enrichment(new.drop("content_english", "topic"), E.enrichment_outcomes(wanted))
    sinks.append_reviews(sinks.stage(enriched, new_work_dir(spark, "new_rows")), history_path)


def run_store_rebuild(spark: SparkSession, backfill: DataFrame, deliveries: DataFrame, calls: DataFrame,
                      history_path: str, freshness_path: str) -> DataFrame:
    """Build the history from legacy documents, all deliveries and recorded model calls, and return it.

    Each review is stored once: as the legacy documents have it, else as it was
    first delivered.  The freshness marker comes last.  A run on a finished history
    adds nothing, and one that was stopped goes on where the history ends.
    """
    legacy = L.backfill_to_history(backfill).withColumn("app_id", F.lit(None).cast("string"))
    _add_missing(spark, legacy.dropDuplicates(["review_id"]), calls, history_path)
    first = FD.to_history_rows(FD.first_delivery(deliveries), extra=["fetched_at"])
    _add_missing(spark, first, calls, history_path)
    sinks.upsert_freshness(SC.refresh_marker(deliveries), freshness_path)
    return sinks.read_store(spark, history_path)


def run_history_dedupe(spark: SparkSession, history_path: str) -> DataFrame:
    """Rewrite the history so each review id appears once (earliest stored version), and return it.

    Only months with a repeated id are rewritten; a month that holds nothing but
    later copies is emptied.  A second run finds nothing to do.
    """
    sinks.finish_rewrites(spark, history_path)
    history = sinks.read_stored(spark, history_path)
    repeated = history.groupBy("review_id").count().where("count > 1").select("review_id")
    rows = history.join(repeated, "review_id", "left_semi")
    months = [m for (m,) in rows.select("review_month").distinct().collect()]
    affected = history.where(F.col("review_month").isin(months))
    kept = affected.join(repeated, "review_id", "left_anti").unionByName(SC.earliest_version(rows, history.columns))
    sinks.rewrite_months(kept, months, history_path)
    return sinks.read_store(spark, history_path)


def run_history_compaction(spark: SparkSession, history_path: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the many small files that daily appends leave in a month, and return the months rewritten.

    A month is due when its files hold less than half of ``file_bytes`` on average;
    afterwards they hold about that much, so a second run finds nothing to do.  Rows
    don't change.
    """
    sinks.finish_rewrites(spark, history_path)
    due = (sinks.month_files(spark, history_path)
           .where((F.col("n_files") > 1) & (F.col("n_bytes") * 2 < F.col("n_files") * F.lit(file_bytes))))
    months = [r.review_month for r in due.select("review_month").collect()]
    rows = sinks.read_stored(spark, history_path).where(F.col("review_month").isin(months))
    sinks.rewrite_months(rows, months, history_path, file_bytes)
    return spark.createDataFrame([(m,) for m in months], "review_month date")


def store_first_deliveries(spark: SparkSession, deliveries: DataFrame, history_path: str, known_ids: DataFrame,
                           ledger_path: str, journal: str, backend: Callable[[], Callable], partitions: int | None = None) -> None:
    """Store each delivered review as its earliest fetch has it, enriched by recorded or new model calls.

    Reviews in ``known_ids`` are left out.  A fetch that arrives late but is earlier
    than the stored one takes its place, so the order of arrival doesn't matter, and
    applying deliveries again changes nothing.
    """
    first = FD.new_review_filter_by_id(FD.first_delivery(deliveries), known_ids)
    first = FD.to_history_rows(first, extra=["fetched_at"]).drop("content_english", "topic")
    # A stored row whose fetch is unknown is never replaced.
    fetched = F.coalesce("fetched_at", F.lit("0001-01-01").cast("timestamp_ntz"))
    stored = (sinks.read_stored(spark, history_path).join(first.select("review_id"), "review_id", "left_semi")
              .groupBy("review_id").agg(F.min(fetched).alias("_fetched"), F.collect_set("review_month").alias("_months")))
    changed = first.join(stored, "review_id", "left").where("_fetched IS NULL OR fetched_at < _fetched")
    changed = sinks.stage(changed, new_work_dir(spark, "changed_reviews"))

    requests = M.enrichment_requests(changed)
    due = M.due_requests(requests, sinks.read_ledger(spark, ledger_path))
    append_calls(spark, M.call_model(due, backend, journal, partitions), ledger_path)
    asked = requests.select("review_id", "task", F.col("text_digest").alias("_digest"))
    calls = (sinks.read_ledger(spark, ledger_path).join(asked, ["review_id", "task"])
             .where("text_digest IS NULL OR text_digest = _digest"))
    enriched = E.attach_enrichment(changed, E.enrichment_outcomes(calls))
    enriched = sinks.stage(enriched, new_work_dir(spark, "enriched_reviews"))

    sinks.append_reviews(enriched.where("_fetched IS NULL").drop("_fetched", "_months"), history_path)
    late = enriched.where("_fetched IS NOT NULL")
    months = [m for (m,) in late.select(F.explode(F.array_append("_months", F.col("review_month")))).distinct().collect()]
    if months:
        kept = (sinks.read_stored(spark, history_path).where(F.col("review_month").isin(months))
                .join(late.select("review_id"), "review_id", "left_anti"))
        sinks.rewrite_months(kept.unionByName(late.drop("_fetched", "_months")), months, history_path)


def run_enrichment_catch_up(spark: SparkSession, history_path: str, ledger_path: str, journal: str, backend: Callable[[], Callable],
                            partitions: int | None = None) -> DataFrame:
    """Ask a model again where stored low-rated reviews lack a usable translation or topic, and return the history.

    Rows are judged one by one.  An answer replaces what was stored; a row that got
    none stays as it is.  Only months with such rows are rewritten.  Every call is
    appended to the ledger.  ``journal`` is this run's own folder: a run that was
    stopped goes on with it, a later one asks anew with another.
    """
    sinks.finish_rewrites(spark, history_path)
    history, due = sinks.read_stored(spark, history_path), M.unusable()
    calls = M.call_model(M.enrichment_requests(history, due=due), backend, journal, partitions)
    calls = sinks.stage(calls, new_work_dir(spark, "catch_up_calls"))
    append_calls(spark, calls, ledger_path)

    # One review may have rows with different texts, so answers go by review and text.
    about = lambda digest: F.concat_ws(" ", "review_id", digest)
    outcomes = E.enrichment_outcomes(calls.withColumn("call_id", F.lit(0)).withColumn("review_id", about("text_digest")))
    answers = sinks.stage(outcomes.select(
        F.col("review_id").alias("_about"), F.when(F.col("translate_status") != "fallback", F.col("content_english")).alias("_translate"),
        F.when(F.col("topic_status") == "ok", F.col("topic")).alias("_topic")), new_work_dir(spark, "catch_up_answers"))

    def changed(rows: DataFrame) -> DataFrame:
        """The answers that each row takes over, as ``_translate`` and ``_topic``; null for none."""
        rows = rows.withColumn("_about", F.when(F.col("score") <= 3, about(M.text_digest("content_original"))))
        return rows.join(answers, "_about", "left").withColumns({f"_{t}": F.when(is_due, F.col(f"_{t}")) for t, is_due in due.items()})

    months = changed(history).where("_translate IS NOT NULL OR _topic IS NOT NULL").select("review_month").distinct()
    months = [m for (m,) in months.collect()]
    rows = changed(history.where(F.col("review_month").isin(months))).withColumns({
        "content_english": F.coalesce("_translate", "content_english"), "topic": F.coalesce("_topic", "topic")})
    sinks.rewrite_months(rows.select(*history.columns), months, history_path)
    return sinks.read_store(spark, history_path)
