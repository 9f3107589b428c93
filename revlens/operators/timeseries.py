"""Gap-filled time series of ratings, sentiments and topics.

Every series is built the same way, with two small shuffles regardless of
table size:

1. one pass over the reviews aggregates per (keys, day) with map-side
   partial aggregation, so a hot app costs no more than a cold one;
2. each day row is tagged with its bucket for every period and the day
   aggregates are rolled up to (keys, period, bucket);
3. a calendar spine from the first to the last bucket of each series is
   unioned in with zero counts, so empty buckets appear without a join.

Windows for growth then run per (keys, period) over at most one row per
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import bucket, growth, sentiment
from revlens.schema import PERIODS, SENTIMENTS, TOPICS

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY"}


def _period_buckets(day_col: str, periods) -> F.Column:
    """Array of (period, bucket) structs for a day, one per period."""
    return F.array(*[F.struct(F.lit(p).alias("period"), bucket(day_col, p).alias("bucket"))
                     for p in periods])


def rollup_days(daily: DataFrame, keys, measures, periods=PERIODS) -> DataFrame:
    """Sum day-level measures into (keys, period, bucket) rows."""
    tagged = daily.select(*keys, F.explode(_period_buckets("day", periods)).alias("pb"), *measures)
    return (tagged.groupBy(*keys, F.col("pb.period").alias("period"), F.col("pb.bucket").alias("bucket"))
            .agg(*[F.sum(m).alias(m) for m in measures]))


def _buckets_until(period: str, b: F.Column, nxt: F.Column) -> F.Column:
    """Buckets from ``b`` up to, not including, ``nxt`` (just ``b`` if ``nxt`` is null).

    Months are stepped from month starts and mapped to month ends, so a
    29 February never drifts into 29 March.
    """
    if period == "month":
        run = F.transform(
            F.sequence(F.trunc(b, "month"), F.add_months(F.trunc(nxt, "month"), -1),
                       F.expr("INTERVAL 1 MONTH")),
            lambda d: F.last_day(d))
    else:
        days = 1 if period == "day" else 7
        run = F.sequence(b, F.date_sub(nxt, days), F.expr(_STEP[period]))
    return F.when(nxt.isNull(), F.array(b)).otherwise(run)


def _fill_forward(series: DataFrame, part, measures, periods=PERIODS) -> DataFrame:
    """Emit each observed bucket and the empty buckets up to the next observed one."""
    w = Window.partitionBy(*part).orderBy("bucket")
    series = series.withColumn("_next", F.lead("bucket").over(w))
    nxt = F.col("_next")
    b = F.col("bucket")
    run = None
    for p in periods:
        run = (F.when(F.col("period") == p, _buckets_until(p, b, nxt)) if run is None
               else run.when(F.col("period") == p, _buckets_until(p, b, nxt)))
    keep = [c for c in series.columns if c not in set(measures) | {"bucket", "_next"}]
    return (series.select(*keep, F.col("bucket").alias("_obs"), *measures,
                          F.explode(run).alias("bucket"))
            .select(*keep, "bucket", *[
                F.when(F.col("bucket") == F.col("_obs"), F.col(m)).otherwise(F.lit(0)).cast("bigint").alias(m)
                for m in measures]))


def gap_fill(series: DataFrame, keys, measures, periods=PERIODS) -> DataFrame:
    """Every bucket from each series' first to last observed bucket.

    Empty buckets get zero measures.  Works on the bucket-level series only
    (one window per keys and period), so the review table is scanned once.
    """
    return _fill_forward(series.select(*keys, "period", "bucket", *measures),
                         [*keys, "period"], measures, periods)


def _day(df: DataFrame) -> F.Column:
    return F.to_date("reviewed_at").alias("day")


def rating_trend(df: DataFrame, keys=("app_id",), periods=PERIODS) -> DataFrame:
    """Review count and mean rating per bucket, for every period, gap-filled.

    ``count`` counts rows with text; ``mean`` averages non-null scores and is
    0 for buckets without any.
    """
    keys = list(keys)
    daily = (df.groupBy(*keys, _day(df))
             .agg(F.count("content_original").alias("n_text"),
                  F.sum("score").cast("bigint").alias("score_sum"),
                  F.count("score").alias("n_score")))
    return rating_series(daily, keys, periods)


def rating_series(daily: DataFrame, keys=("app_id",), periods=PERIODS) -> DataFrame:
    """:func:`rating_trend` from daily ``n_text``, ``score_sum`` and ``n_score``."""
    measures = ["n_text", "score_sum", "n_score"]
    filled = gap_fill(rollup_days(daily, keys, measures, periods), keys, measures, periods)
    mean = F.when(F.col("n_score") > 0, F.col("score_sum") / F.col("n_score")).otherwise(F.lit(0.0))
    return filled.select(*keys, "period", "bucket", mean.alias("mean"), F.col("n_text").alias("count"))


def rating_growth(trend: DataFrame, keys=("app_id",), on_zero: str = "inf") -> DataFrame:
    """Percentage change of count and mean against the previous bucket; see :func:`revlens.functions.growth`."""
    w = Window.partitionBy(*keys, "period").orderBy("bucket")
    return trend.select(*keys, "period", "bucket", "mean", "count",
                        growth("mean", F.lag("mean").over(w), on_zero).alias("mean_growth"),
                        growth("count", F.lag("count").over(w), on_zero).alias("count_growth"))


def _sentiment_daily(df: DataFrame, keys) -> DataFrame:
    s = sentiment("score")
    return (df.groupBy(*keys, _day(df))
            .agg(*[F.count_if(s == F.lit(lab)).alias(lab.lower()) for lab in SENTIMENTS]))


_SENT_COLS = [s.lower() for s in SENTIMENTS]


def sentiment_trend(df: DataFrame, keys=("app_id",), periods=PERIODS) -> DataFrame:
    """Positive, neutral and negative counts per bucket on one shared calendar."""
    return sentiment_series(_sentiment_daily(df, keys), keys, periods)


def sentiment_series(daily: DataFrame, keys=("app_id",), periods=PERIODS) -> DataFrame:
    """:func:`sentiment_trend` from daily counts named like the sentiments in lower case."""
    keys = list(keys)
    series = rollup_days(daily, keys, _SENT_COLS, periods)
    return gap_fill(series, keys, _SENT_COLS, periods).select(*keys, "period", "bucket", *_SENT_COLS)


def sentiment_growth(trend: DataFrame, keys=("app_id",), on_zero: str = "inf") -> DataFrame:
    """Percentage change of each sentiment count against the previous bucket."""
    w = Window.partitionBy(*keys, "period").orderBy("bucket")
    return trend.select(*keys, "period", "bucket", *_SENT_COLS,
                        *[growth(c, F.lag(c).over(w), on_zero).alias(f"{c}_growth") for c in _SENT_COLS])


def sentiment_series_align(df: DataFrame, keys=("app_id",), periods=PERIODS) -> DataFrame:
    """Outer alignment of three separately gap-filled sentiment series.

    Each sentiment's series spans its own first to last bucket; a bucket
    appears when it lies in at least one span, with 0 for series that do
    not cover it.
    """
    keys = list(keys)
    series = rollup_days(_sentiment_daily(df, keys), keys, _SENT_COLS, periods)
    per_label = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("n")) for c in _SENT_COLS])
    long = (series.select(*keys, "period", "bucket", F.explode(per_label).alias("x"))
            .where(F.col("x.n") > 0)
            .select(*keys, "period", "bucket", F.col("x.label").alias("label"), F.col("x.n").alias("n")))
    filled = _fill_forward(long, [*keys, "period", "label"], ["n"], periods)
    return (filled.groupBy(*keys, "period", "bucket")
            .agg(*[F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(c)
                   for c in _SENT_COLS]))


def topic_trend(df: DataFrame, keys=("app_id",), periods=PERIODS, topics=TOPICS) -> DataFrame:
    """Reviews per known topic and bucket, with each topic's share of the bucket.

    Only rows whose topic is exactly one of ``topics`` count.  Every bucket
    between the first and last one holding such a row lists all topics.
    """
    keys = list(keys)
    cols = [f"t{i}" for i in range(len(topics))]
    daily = (df.where(F.col("topic").isin(*topics))
             .groupBy(*keys, _day(df))
             .agg(*[F.count_if(F.col("topic") == F.lit(t)).alias(c) for t, c in zip(topics, cols)]))
    filled = gap_fill(rollup_days(daily, keys, cols, periods), keys, cols, periods)
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    per_topic = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(c).alias("reviews"))
                          for t, c in zip(topics, cols)])
    return (filled.select(*keys, "period", "bucket", total.alias("total"),
                          F.explode(per_topic).alias("x"))
            .select(*keys, "period", "bucket", F.col("x.topic").alias("topic"),
                    F.col("x.reviews").cast("bigint").alias("reviews"),
                    F.when(F.col("total") > 0, F.col("x.reviews") / F.col("total") * 100.0)
                    .alias("share")))
