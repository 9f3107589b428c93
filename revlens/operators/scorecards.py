"""Dashboard figures: scorecards, shares, top-n lists, audits and app metadata.

All aggregates group by app (``keys``) with map-side partial aggregation, so
an app holding a third of the reviews does not pile up in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import (
    installs_label,
    month_start,
    round_half_even,
    sentiment,
    thousands_label,
)
from revlens.schema import HISTORY_COLUMNS, SENTIMENTS, TOPICS


def average_rating(df: DataFrame, keys=("app_id",)) -> DataFrame:
    """Mean of non-null scores, rounded half to even to two decimals."""
    return df.groupBy(*keys).agg(round_half_even(F.avg("score"), 2).alias("average_rating"),
                                 F.count("score").alias("scored"))


def total_reviews(df: DataFrame, keys=("app_id",)) -> DataFrame:
    """Row count with a thousands-separated label."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_reviews"))
            .withColumn("label", thousands_label("total_reviews")))


def _label_rows(counts: DataFrame, keys, labels, cols, label_name: str) -> DataFrame:
    per = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(c).alias("n")) for lab, c in zip(labels, cols)])
    return counts.select(*keys, "_total", F.explode(per).alias("x")).select(
        *keys, F.col("x.label").alias(label_name), F.col("x.n").alias("reviews"), "_total")


def sentiment_share(df: DataFrame, keys=("app_id",)) -> DataFrame:
    """Count and percentage of each sentiment; three rows per group, zeros included."""
    s = sentiment("score")
    return sentiment_shares(df.groupBy(*keys).agg(*[F.count_if(s == lab).alias(lab) for lab in SENTIMENTS]), keys)


def sentiment_shares(counts: DataFrame, keys=("app_id",)) -> DataFrame:
    """:func:`sentiment_share` from one row per group with a count named like each sentiment."""
    counts = counts.withColumn("_total", sum((F.col(c) for c in SENTIMENTS[1:]), F.col(SENTIMENTS[0])))
    return (_label_rows(counts, keys, SENTIMENTS, SENTIMENTS, "sentiment")
            .select(*keys, "sentiment", "reviews",
                    (F.col("reviews") / F.col("_total") * 100.0).alias("pct")))


def topic_share(df: DataFrame, keys=("app_id",), topics=TOPICS) -> DataFrame:
    """Share of each known topic among the group's topic-labelled rows.

    Six rows per group; shares are rounded half to even to two decimals and
    null when the group has no row with a known topic.
    """
    return topic_shares(df.groupBy(*keys).agg(*[F.count_if(F.col("topic") == x).alias(x) for x in topics]), keys, topics)


def topic_shares(counts: DataFrame, keys=("app_id",), topics=TOPICS) -> DataFrame:
    """:func:`topic_share` from one row per group with a count named like each topic."""
    counts = counts.withColumn("_total", sum((F.col(c) for c in topics[1:]), F.col(topics[0])))
    share = F.when(F.col("_total") > 0, round_half_even(F.col("reviews") / F.col("_total") * 100.0, 2))
    return (_label_rows(counts, keys, topics, topics, "topic")
            .select(*keys, "topic", "reviews", share.alias("share")))


def topic_row_bounds(df: DataFrame, keys=("app_id",), topics=TOPICS[:4], cap: int = 100) -> DataFrame:
    """Largest count among ``topics`` and that count capped at ``cap``."""
    t = F.col("topic")
    counts = [F.count_if(t == F.lit(x)) for x in topics]
    return (df.groupBy(*keys).agg(F.greatest(*counts).alias("largest"))
            .withColumn("default_rows", F.least(F.col("largest"), F.lit(cap).cast("bigint"))))


def topic_top_n(df: DataFrame, n: int = 100, keys=("app_id",), topics=TOPICS,
                content: str = "content_original") -> DataFrame:
    """The newest ``n`` rows of each known topic per group.

    Ordered by review time descending, then review id.  The row-number
    filter plans as a per-group limit applied before the shuffle.
    """
    w = Window.partitionBy(*keys, "topic").orderBy(F.col("reviewed_at").desc(), F.col("review_id"))
    return (df.where(F.col("topic").isin(*topics))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(*keys, "topic", F.col("rank").cast("int").alias("rank"), "review_id", "reviewed_at",
                    F.col(content).alias("content"), "score"))


def global_rank(df: DataFrame, order, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without moving them into one task.

    Rows are range-partitioned on the order (a hash of the row breaks runs
    of equal keys, so one hot key spreads over several ranges) and sorted
    within each range.  Each row's rank is its position inside its range
    plus the number of rows in all earlier ranges; the per-range counts are
    one row per partition, a table whose size is bounded by the partition
    count, and are broadcast back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = (df.withColumn("_tb", tiebreak)
               .repartitionByRange(n, *order, F.col("_tb"))
               .sortWithinPartitions(*order, F.col("_tb"))
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    # Partition ids and positions must be the same for the counting branch
    # and the numbering branch, whatever adaptive execution coalesces, so the
    # numbered rows are materialised once: a reliable checkpoint in the
    # shared checkpoint folder when one is configured, else a disk-backed cache.
    if spark.sparkContext.getCheckpointDir():
        ordered = ordered.checkpoint(eager=True)
    else:
        ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
        ordered.count()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
            .drop("_tb", "_part", "_pos", "_offset"))


def newest_first(df: DataFrame) -> DataFrame:
    """All rows numbered newest first (review time descending, then review id)."""
    ranked = global_rank(df.select("review_id", "reviewed_at", "app_id", "score"),
                         [F.col("reviewed_at").desc(), F.col("review_id").asc()])
    return ranked.select("rank", "review_id", "reviewed_at", "app_id", "score")


def monthly_app_summary(df: DataFrame) -> DataFrame:
    """Per app and month: volume, mean score, sentiments and enrichment coverage."""
    s = sentiment("score")
    return (df.groupBy("app_id", month_start("reviewed_at").alias("review_month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("score").alias("mean_score"),
                 F.count_if(s == "Positive").alias("positive"),
                 F.count_if(s == "Neutral").alias("neutral"),
                 F.count_if(s == "Negative").alias("negative"),
                 F.count_if(F.col("score") <= 3).alias("low_rated"),
                 F.count_if(F.col("topic").isin(*TOPICS)).alias("with_topic"),
                 F.count_distinct("review_id").alias("distinct_reviews")))


def distinct_reviews(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (nulls compare equal)."""
    return df.distinct()


def duplicate_review_audit(df: DataFrame) -> DataFrame:
    """Review ids stored more than once, classified as repeat, renamed or changed.

    Repeated ids are found first with an id-only aggregate; rows are then
    compared by a digest that tells nulls from texts, so no text is shuffled.
    """
    cols = [c for c in HISTORY_COLUMNS if c in df.columns]
    whole_row = F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
    repeated = (df.groupBy("review_id").agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1).select("review_id"))
    distinct_rows = (df.join(repeated, "review_id", "left_semi")
                     .groupBy("review_id", "user_name", whole_row).agg(F.count(F.lit(1)).alias("_n")))
    per_id = (distinct_rows.groupBy("review_id")
              .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                   (F.count_distinct("user_name")
                    + F.max(F.col("user_name").isNull().cast("int"))).alias("names"))
              .where(F.col("rows") > 1))
    kind = (F.when(F.col("distinct_rows") == 1, F.lit("repeat"))
            .when(F.col("names") > 1, F.lit("renamed"))
            .otherwise(F.lit("changed")))
    return per_id.select("review_id", "rows", "distinct_rows", F.col("names").cast("bigint").alias("names"),
                         kind.alias("kind"))


def earliest_version(df: DataFrame, columns=HISTORY_COLUMNS) -> DataFrame:
    """One row per review id: the earliest review time, then the smallest name (nulls last)."""
    cols = [c for c in columns if c in df.columns]
    w = Window.partitionBy("review_id").orderBy(
        F.col("reviewed_at").asc(), F.col("user_name").asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def approx_reviewer_counts(feed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Distinct reviewer names per app and month, within a few percent.

    One HyperLogLog sketch per group, merged map-side: of fixed size however
    many names a group has, and exact for small groups.
    """
    return (feed.where(F.col("userName").isNotNull())
            .groupBy("app_id", month_start("at").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userName", F.lit(sketch_bits))).alias("reviewers")))


def approx_review_length_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of review length per app.

    ``accuracy`` bounds the rank error to ``1 / accuracy`` of the group.
    """
    length = F.length("content_original")
    return (df.where(F.col("content_original").isNotNull())
            .groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(length, [0.5, 0.9], accuracy).alias("q"))
            .select("app_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def app_info_latest(app_info: DataFrame) -> DataFrame:
    """Each app's latest store-page snapshot, without the comments list."""
    keep = [c for c in app_info.columns if c != "comments"]
    row = F.struct(*[F.col(c) for c in keep])
    return app_info.groupBy("app_id").agg(F.max_by(row, F.col("fetched_at")).alias("r")).select("r.*")


# App attributes listed by the transposed metadata view, in display order.
APP_ATTRIBUTES = ("title", "developer", "genre", "installs", "min_installs", "score",
                  "ratings", "reviews", "version")


def app_info_transpose(latest: DataFrame, attributes=APP_ATTRIBUTES, wide: bool = False) -> DataFrame:
    """Attribute-by-app view of the current metadata, values as strings.

    Long form (default): one row per (app, attribute) with the app's title
    as ``title_header``.  Wide form: one row per attribute and one column per
    app, named by its title; apps that share a title are told apart by their id
    in brackets.  Use it for a bounded set of apps (one row per app in ``latest``).
    """
    if wide:
        same = F.count(F.lit(1)).over(Window.partitionBy("title")) > 1
        header = F.when(F.col("title").isNull() | same, F.concat(F.coalesce("title", F.lit("")), F.lit(" ("), "app_id", F.lit(")")))
        named = latest.select(F.btrim(F.coalesce(header, "title")).alias("_header"), *[F.col(a).cast("string").alias(a) for a in attributes])
        return named.transpose("_header").withColumnRenamed("key", "attribute")
    per = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                    for a in attributes])
    return (latest.select("app_id", F.col("title").alias("title_header"), F.explode(per).alias("x"))
            .select("app_id", "title_header", "x.attribute", "x.value"))


def report_scorecard(rows: DataFrame, apps: DataFrame) -> DataFrame:
    """Average rating, total reviews and install label per app.

    ``rows`` are the reviews in range; ``apps`` is the latest metadata per
    app, one row per app, so apps without reviews still get a card.
    """
    return scorecard_of(rows.groupBy("app_id").agg(round_half_even(F.avg("score"), 2).alias("average_rating"),
                                                   F.count(F.lit(1)).alias("total_reviews")), apps)


def scorecard_of(stats: DataFrame, apps: DataFrame) -> DataFrame:
    """:func:`report_scorecard` from each app's ``average_rating`` and ``total_reviews``."""
    return (apps.select("app_id", installs_label("installs").alias("installs"))
            .join(stats, "app_id", "left")
            .select("app_id", "average_rating",
                    F.coalesce(F.col("total_reviews"), F.lit(0).cast("bigint")).alias("total_reviews"),
                    "installs"))


# Label of a freshness time: weekday, month name, day, year and clock time.
REFRESH_LABEL_FORMAT = "EEEE, MMMM dd yyyy 'at' HH:mm:ss"


def refresh_marker(feed: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Per app, the last fetch time shifted to local time and its display label."""
    ts = F.col("refreshed_at")
    return (feed.groupBy(F.col("app_id").alias("dataset"))
            .agg((F.max("fetched_at") + F.expr(f"INTERVAL {int(offset_hours)} HOURS")).alias("refreshed_at"))
            .withColumn("label", F.date_format(ts, REFRESH_LABEL_FORMAT)))
