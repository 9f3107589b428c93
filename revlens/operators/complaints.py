"""What users complain about, and when: daily spikes, the effect of releases, and frequent phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.timeseries import gap_fill
from revlens.schema import TOPICS

# Three whole numbers without leading zeros, joined by dots.
RELEASE = r"\A(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\z"
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def complaint_spikes(feed: DataFrame, max_score: int = 3, days: int = 30, deviations: int = 3) -> DataFrame:
    """Days on which an app got far more low-rated reviews than in the ``days`` before.

    A review counts on the day it had at its first fetch.  Every day with a full
    stretch of days before it is returned; ``is_spike`` marks those above the
    mean by more than ``deviations`` standard deviations.  It is decided on
    whole numbers, so rounding cannot tip a tie.
    """
    first = feed.groupBy("reviewId").agg(F.min_by(F.struct("app_id", "at", "score"), "fetched_at").alias("r"))
    daily = (first.select("r.*").where(F.col("at").isNotNull())
             .groupBy("app_id", F.lit("day").alias("period"), F.to_date("at").alias("bucket"))
             .agg(F.count_if(F.col("score") <= max_score).alias("low")))
    before = Window.partitionBy("app_id").orderBy("bucket").rowsBetween(-days, -1)
    low, total = F.col("low"), F.col("total")
    spread = days * F.col("squares") - total * total
    above = days * low - total
    return (gap_fill(daily, ["app_id"], ["low"], ("day",))
            .select("app_id", "bucket", "low", F.count("low").over(before).alias("n"),
                    F.sum("low").over(before).alias("total"), F.sum(low * low).over(before).alias("squares"))
            .where(F.col("n") == days)
            .select("app_id", F.col("bucket").alias("day"), low.alias("low_reviews"), (total / days).alias("usual_mean"),
                    (F.sqrt(spread) / days).alias("usual_stddev"),
                    ((above > 0) & (above * above > deviations ** 2 * spread)).alias("is_spike")))


def release_impact(feed: DataFrame, max_score: int = 3) -> DataFrame:
    """How the reviews of each release rate it, compared with the app's release before.

    A review counts for the release named at its latest fetch.  Releases are
    ordered number by number; the window sees one row per release.
    """
    latest = feed.groupBy("reviewId").agg(
        F.max_by(F.struct("app_id", F.col("reviewCreatedVersion").alias("app_version"), "score"), "fetched_at").alias("r"))
    releases = (latest.select("r.*").where(F.col("app_version").rlike(RELEASE)).groupBy("app_id", "app_version")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"),
                     F.avg((F.col("score") <= max_score).cast("int")).alias("low_share")))
    # Without leading zeros, the longer number is the larger one.
    numbers = F.transform(F.split("app_version", r"\."), lambda x: F.struct(F.length(x), x))
    before = Window.partitionBy("app_id").orderBy(numbers)
    return releases.select(
        "*", F.lag("app_version").over(before).alias("previous_version"),
        (F.col("mean_score") - F.lag("mean_score").over(before)).alias("score_change"),
        (F.col("low_share") - F.lag("low_share").over(before)).alias("low_share_change"))


def complaint_phrases(history: DataFrame, n: int = 100, max_score: int = 3, topics=TOPICS) -> DataFrame:
    """The ``n`` two-word phrases that most low-rated reviews of an app and topic have."""
    words = F.regexp_extract_all(F.lower("content_original"), F.lit(WORD), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    phrases = (history.where((F.col("score") <= max_score) & F.col("topic").isin(*topics))
               .select("app_id", "topic", "review_id", words.alias("words"))
               .select("app_id", "topic", "review_id", F.explode(F.array_distinct(pairs)).alias("phrase"))
               .where("phrase IS NOT NULL").distinct()
               .groupBy("app_id", "topic", "phrase").agg(F.count("review_id").alias("reviews")))
    order = Window.partitionBy("app_id", "topic").orderBy(F.col("reviews").desc(), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("app_id", "topic", "rank", "phrase", "reviews"))
