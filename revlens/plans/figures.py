"""Stored daily figures per app, kept up to date with each batch of deliveries.

Reports can be drawn from them without reading reviews.  Next to the figures lies
a log of what each review last counted as, so that an edit takes the old figures
away again.  Both are written as versions: a run reads the new deliveries, the log
rows of their reviews and the former figures, and running a version again
replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import round_half_even, sentiment
from revlens.operators import feed as FD
from revlens.schema import SENTIMENTS, TOPICS
from revlens.session import new_work_dir
from revlens.sources import sinks

TOPIC_FIGURES = {t: t.lower().replace(" ", "_") for t in TOPICS}
FIGURES = ("reviews", "with_text", "scored", "score_sum", *(s.lower() for s in SENTIMENTS), *TOPIC_FIGURES.values())
COUNTED = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("app_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("has_text", T.BooleanType()), T.StructField("score", T.IntegerType()), T.StructField("topic", T.StringType()),
    T.StructField("last_fetched_at", T.TimestampNTZType())])
STORED_FIGURES = T.StructType([T.StructField("app_id", T.StringType()), T.StructField("day", T.DateType()),
                               *[T.StructField(f, T.LongType()) for f in FIGURES]])


def counted_as(rows: DataFrame) -> DataFrame:
    """What stored-shape rows with ``last_fetched_at`` count as."""
    return rows.select("review_id", "app_id", F.to_date("reviewed_at").alias("day"), F.col("content_original").isNotNull().alias("has_text"),
                       "score", "topic", "last_fetched_at")


def daily_figures(counted: DataFrame, weight: str | None = None, keys=("app_id",)) -> DataFrame:
    """Figures per app (or other ``keys``) and day; ``weight`` names a column of 1 and -1 for rows to add and take away."""
    w = F.col(weight) if weight else F.lit(1)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, w)), F.lit(0)).cast("bigint")
    mood = sentiment("score")
    return counted.groupBy(*keys, "day").agg(
        total(F.lit(True)).alias("reviews"), total(F.col("has_text")).alias("with_text"),
        total(F.col("score").isNotNull()).alias("scored"),
        F.coalesce(F.sum(F.col("score") * w), F.lit(0)).cast("bigint").alias("score_sum"),
        *[total(mood == s).alias(s.lower()) for s in SENTIMENTS],
        *[total(F.col("topic") == t).alias(name) for t, name in TOPIC_FIGURES.items()])


def start_figures(spark: SparkSession, history: DataFrame, folder: str) -> None:
    """Write version 0: the figures of the stored history."""
    sinks.write_version(counted_as(FD.history_current_state(history)), f"{folder}/counted", 0)
    sinks.write_version(daily_figures(sinks.read_version(spark, f"{folder}/counted", COUNTED, 0)), f"{folder}/figures", 0)


def refresh_figures(spark: SparkSession, deliveries: DataFrame, folder: str, version: int) -> DataFrame:
    """Apply deliveries to the figures of the version before, and return the new ones.

    A review counts once, as its latest fetch has it; its topic stays as stored.
    Deliveries may come again or late: an older fetch changes nothing.
    """
    latest = FD.latest_delivery(deliveries.where("reviewId IS NOT NULL"), ("reviewId", "app_id", "at", "content", "score", "fetched_at"))
    latest = latest.select(F.col("reviewId").alias("review_id"), "app_id", F.to_date("at").alias("day"),
                           F.col("content").isNotNull().alias("has_text"), "score", "fetched_at")
    versioned = T.StructType([*COUNTED.fields, T.StructField("version", T.LongType())])
    log = spark.read.schema(versioned).parquet(f"{folder}/counted").where(F.col("version") < version)
    before = (log.join(latest.select("review_id"), "review_id", "left_semi").groupBy("review_id")
              .agg(F.max_by(F.struct(*COUNTED.fieldNames()), "version").alias("old")))
    newer = F.col("old").isNull() | F.col("old.last_fetched_at").isNull() | (F.col("fetched_at") > F.col("old.last_fetched_at"))
    changes = latest.join(before, "review_id", "left").where(newer).select(
        "old", F.struct("review_id", "app_id", "day", "has_text", "score", F.col("old.topic").alias("topic"),
                        F.col("fetched_at").alias("last_fetched_at")).alias("new"))
    changes = sinks.stage(changes, new_work_dir(spark, "figure_changes"))
    sinks.write_version(changes.select("new.*"), f"{folder}/counted", version)

    signed = changes.select(F.explode(F.array(F.struct(F.col("new").alias("r"), F.lit(1).alias("w")),
                                              F.struct(F.col("old").alias("r"), F.lit(-1).alias("w"))))).where("col.r IS NOT NULL")
    deltas = daily_figures(signed.select("col.r.*", "col.w"), "w")
    former = sinks.read_version(spark, f"{folder}/figures", STORED_FIGURES, version - 1)
    figures = (former.unionByName(deltas).groupBy("app_id", "day").agg(*[F.sum(f).alias(f) for f in FIGURES]).where("reviews > 0"))
    sinks.write_version(figures, f"{folder}/figures", version)
    return sinks.read_version(spark, f"{folder}/figures", STORED_FIGURES, version)


def totals(figures: DataFrame, keys=("app_id",)) -> DataFrame:
    """The figures of all days together, with ``average_rating``."""
    mean = F.try_divide(F.sum("score_sum"), F.sum("scored"))
    return figures.groupBy(*keys).agg(*[F.sum(f).alias(f) for f in FIGURES], round_half_even(mean, 2).alias("average_rating"))
