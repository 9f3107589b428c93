"""Every dashboard figure for one date range and period.

Scorecards, the gap-filled rating and sentiment trends with growth, the
sentiment and topic shares, and the newest reviews per topic.  All but the
newest reviews follow from one small table of daily figures: stored ones (see
:mod:`revlens.plans.figures`), or else counted from the range's reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import scorecards as SC
from revlens.operators import selection as SEL
from revlens.operators import timeseries as TS
from revlens.plans import figures as G
from revlens.schema import SENTIMENTS, TOPICS


def review_report(history: DataFrame, app_info: DataFrame, period: str, start, end,
                  language: str = "original", n: int | None = None, dedupe: bool = False,
                  keys=("app_id",), stored_figures: DataFrame | None = None) -> dict[str, DataFrame]:
    """All figures of the dashboard as a dict of DataFrames.

    ``n`` rows per topic default to the largest of the first four topic
    counts capped at 100, per app.  With ``stored_figures`` only the newest
    reviews are read from ``history``.
    """
    rows = SEL.review_range_scan(history, start, end, spill_days=1)
    if dedupe:
        rows = rows.distinct()
    if stored_figures is None:
        counted = rows.select(*keys, F.to_date("reviewed_at").alias("day"), F.col("content_original").isNotNull().alias("has_text"),
                              "score", "topic")
        daily = G.daily_figures(counted, keys=keys)
    else:
        lo, hi = SEL.range_bounds(start, end, 1)
        daily = stored_figures.where(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    measured = daily.withColumnsRenamed({"with_text": "n_text", "scored": "n_score"})
    trend = TS.rating_series(measured, keys, periods=(period,))
    sentiments = TS.sentiment_series(daily, keys, periods=(period,))
    total = G.totals(daily, keys)
    listed = rows
    if language == "english":
        listed = rows.withColumn("content_original", SEL.clean_translation("content_english"))
    if n is None:
        largest = F.greatest(*[G.TOPIC_FIGURES[t] for t in TOPICS[:4]])
        top = SC.topic_top_n(listed, 100, keys).join(total.select(*keys, largest.alias("_largest")), list(keys))
        top = top.where(F.col("rank") <= F.col("_largest")).drop("_largest")
    else:
        top = SC.topic_top_n(listed, n, keys)
    return {
        "average_rating": total.select(*keys, "average_rating", "scored"),
        "total_reviews": total.select(*keys, F.col("reviews").alias("total_reviews"), F.format_number("reviews", 0).alias("label")),
        "scorecard": SC.scorecard_of(total.withColumnRenamed("reviews", "total_reviews"), SC.app_info_latest(app_info)),
        "rating_growth": TS.rating_growth(trend, keys),
        "sentiment_growth": TS.sentiment_growth(sentiments, keys),
        "sentiment_share": SC.sentiment_shares(total.select(*keys, *[F.col(s.lower()).alias(s) for s in SENTIMENTS]), keys),
        "topic_share": SC.topic_shares(total.select(*keys, *[F.col(c).alias(t) for t, c in G.TOPIC_FIGURES.items()]), keys),
        "topic_top_n": top,
    }


def report_figures(figures: dict[str, DataFrame]) -> DataFrame:
    """All figures of a report in one long table.

    Columns: figure, app_id, bucket (null for whole-range figures), label,
    value, rank and text.  Only ``newest_reviews`` has a rank: its bucket is the
    review's day, its label the topic, its value the score and its text the
    review.  The install label is the text of its scorecard row.
    """
    def long(df, figure, label_col, value_cols, bucket=False):
        values = F.array(*[F.struct((F.col(label_col) if label_col else F.lit(v)).cast("string").alias("label"),
                                    F.col(v).cast("double").alias("value")) for v in value_cols])
        return df.select(F.lit(figure).alias("figure"), "app_id",
                         (F.col("bucket") if bucket else F.lit(None).cast("date")).alias("bucket"),
                         F.inline(values), F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("text"))

    installs = figures["scorecard"].select(
        F.lit("scorecard").alias("figure"), "app_id", F.lit(None).cast("date").alias("bucket"),
        F.lit("installs").alias("label"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("int").alias("rank"), F.col("installs").alias("text"))
    newest = figures["topic_top_n"].select(
        F.lit("newest_reviews").alias("figure"), "app_id", F.to_date("reviewed_at").alias("bucket"),
        F.col("topic").alias("label"), F.col("score").cast("double").alias("value"), "rank",
        F.col("content").alias("text"))
    parts = [
        long(figures["scorecard"], "scorecard", None, ["average_rating", "total_reviews"]),
        installs,
        long(figures["rating_growth"], "trend", None, ["mean", "count", "mean_growth", "count_growth"], True),
        long(figures["sentiment_growth"], "sentiment", None,
             ["positive", "neutral", "negative", "positive_growth", "neutral_growth", "negative_growth"], True),
        long(figures["sentiment_share"], "sentiment_count", "sentiment", ["reviews"]),
        long(figures["sentiment_share"], "sentiment_share", "sentiment", ["pct"]),
        long(figures["topic_share"], "topic_count", "topic", ["reviews"]),
        long(figures["topic_share"], "topic_share", "topic", ["share"]),
        newest,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
