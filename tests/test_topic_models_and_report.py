"""Topic models and the complete report on small rows with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import topic_models as TM
from revlens.plans import jobs
from revlens.plans.report import report_figures, review_report
from revlens.schema import APP_INFO, HISTORY
from revlens.sources.tables import Tables


def _history(spark, rows):
    """Invented reviews from (id, text, score, day of January 2024, topic)."""
    full = [{"review_id": i, "content_original": text, "score": score, "topic": topic, "app_id": "a",
             "reviewed_at": dt.datetime(2024, 1, day), "review_month": dt.date(2024, 1, 1)}
            for i, text, score, day, topic in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in HISTORY.fieldNames()) for r in full], HISTORY)


def test_report_has_every_figure(spark):
    rows = _history(spark, [("r1", "bad", 1, 1, "Package"), ("r2", "slow", 3, 2, "Package"),
                            ("r3", "good", 5, 2, None), ("r4", "later", 1, 9, "Package")])
    app = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), "A", None, None, "1,000+", 1000, None, None, None,
                                  None, None, None)], APP_INFO)
    figures = report_figures(review_report(rows, app, "day", "2024-01-01", "2024-01-02"))
    got = {(r.figure, r.label, r.bucket and r.bucket.day, r["rank"]): (r.value, r.text) for r in figures.collect()}
    assert got["scorecard", "average_rating", None, None] == (3.0, None)
    assert got["scorecard", "total_reviews", None, None] == (3.0, None)
    assert got["scorecard", "installs", None, None][1] is not None
    assert got["trend", "count", 2, None] == (2.0, None) and got["trend", "mean", 2, None] == (4.0, None)
    assert got["trend", "count_growth", 2, None] == (100.0, None)
    assert [got["sentiment_count", s, None, None][0] for s in ("Positive", "Neutral", "Negative")] == [1, 1, 1]
    assert got["topic_count", "Package", None, None] == (2.0, None)
    assert got["topic_share", "Package", None, None] == (100.0, None)
    assert {k: v for k, v in got.items() if k[0] == "newest_reviews"} == {
        ("newest_reviews", "Package", 2, 1): (3.0, "slow"), ("newest_reviews", "Package", 1, 2): (1.0, "bad")}


def test_lda_keeps_emoji_and_marks_texts_without_tokens(spark):
    rows = [(f"r{i}", "iklan banyak" if i % 2 else "jaringan lambat", 1, 1, None) for i in range(20)]
    rows += [("emoji", "😡", 1, 1, None), ("none", " ...", 1, 1, None)]
    got = {r.review_id: r for r in TM.lda_topics(_history(spark, rows), k=2, max_iter=5).collect()}
    assert len(got) == 22
    assert got["emoji"].topic is not None and got["emoji"].weight > 0.5
    assert got["none"].topic is None and got["none"].weight is None and got["none"].top_terms is None


def test_classifier_agrees_with_stored_topics_and_repeats(spark, sf001):
    stored = Tables(spark, sf001).history().select("review_id", "topic").dropDuplicates(["review_id"])
    got = jobs.topic_classifier_train(spark, sf001)
    both = got.join(stored.where("topic IS NOT NULL"), "review_id")
    assert both.agg(F.avg((F.col("topic") == F.col("predicted_topic")).cast("int"))).first()[0] > 0.7
    assert sorted(got.collect()) == sorted(jobs.topic_classifier_train(spark, sf001).collect())
