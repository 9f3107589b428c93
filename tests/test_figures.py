"""Stored daily figures against fresh counts over the merged reviews."""

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import feed as FD
from revlens.plans import figures as G
from revlens.plans.report import report_figures, review_report
from revlens.schema import HISTORY
from revlens.sources.tables import Tables


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_figures_follow_edits_in_any_order_and_repeats(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    app = F.col("app_id") == "com.example.tontonplus"
    history, feed = t.history().where(app), t.feed().where(app)
    middle = F.lit(dt.datetime(2024, 1, 15))
    early, late = feed.where(F.col("fetched_at") < middle), feed.where(F.col("fetched_at") >= middle)
    G.start_figures(spark, history, scratch_dir)
    merged = FD.history_current_state(history)
    assert same(G.sinks.read_version(spark, f"{scratch_dir}/figures", G.STORED_FIGURES, 0), G.daily_figures(G.counted_as(merged)))
    merged = FD.merge_latest(merged, feed)
    want = G.daily_figures(G.counted_as(merged)).cache()
    # The later half comes first; then the earlier one, the same again, and nothing.
    for version, batch in enumerate([late, early, feed, feed.limit(0)], 1):
        out = G.refresh_figures(spark, batch, scratch_dir, version)
    assert same(out, want)
    assert same(G.refresh_figures(spark, early, scratch_dir, 2), want)  # a run that is repeated
    # A report from the stored figures equals one counted from the merged reviews.
    rows = merged.withColumn("review_month", F.trunc(F.to_date("reviewed_at"), "month"))
    fresh = review_report(rows, t.app_info(), "week", "2024-01-01", "2024-03-31")
    from_figures = review_report(rows, t.app_info(), "week", "2024-01-01", "2024-03-31", stored_figures=out)
    assert same(report_figures(from_figures), report_figures(fresh))
    plans = [f._jdf.queryExecution().optimizedPlan().toString() for n, f in from_figures.items() if n != "topic_top_n"]
    assert not any("content_original" in p for p in plans)


def test_an_edit_moves_a_review_and_empties_its_old_day(spark, scratch_dir):
    # Invented fetches of one review.
    rows = [("r", f"2024-01-0{d}", "t", score, f"2024-02-0{d}") for d, score in ((1, 5), (2, None))]
    feed = spark.createDataFrame(rows, "reviewId string, at string, content string, score int, fetched_at string").select(
        "reviewId", F.lit("a").alias("app_id"), F.col("at").cast("timestamp_ntz"), "content", "score", F.col("fetched_at").cast("timestamp_ntz"))
    G.start_figures(spark, spark.createDataFrame([], HISTORY), scratch_dir)
    first = G.refresh_figures(spark, feed.where("score = 5"), scratch_dir, 1).collect()
    second = G.refresh_figures(spark, feed, scratch_dir, 2).collect()
    assert [(str(r.day), r.reviews, r.scored, r.score_sum, r.positive, r.negative) for r in first + second] == [
        ("2024-01-01", 1, 1, 5, 1, 0), ("2024-01-02", 1, 0, 0, 0, 1)]
