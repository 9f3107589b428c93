"""Operators over landed deliveries: de-duplication, new-review detection,
version history and delivery statistics.

A delivery is one fetch of one app and locale: (app_id, lang, country,
fetched_at).  A review is re-fetched by later deliveries, possibly edited.
Joins against the stored history always keep the history on the streamed
side and the batch on the side that adaptive execution may broadcast once
its measured size is known, so the history is scanned (two columns) but
never shuffled for a small batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import month_start, strip_whitespace
from revlens.schema import DELIVERY_KEYS, FEED_COLUMNS, REVIEW_COLUMNS

# Feed columns and their stored history names.
FEED_TO_HISTORY = {
    "reviewId": "review_id",
    "userName": "user_name",
    "userImage": "user_image",
    "content": "content_original",
    "score": "score",
    "thumbsUpCount": "thumbs_up_count",
    "reviewCreatedVersion": "app_version",
    "at": "reviewed_at",
    "replyContent": "reply_content",
    "repliedAt": "replied_at",
}


def feed_delivery_dedupe(feed: DataFrame) -> DataFrame:
    """One row per (reviewId, fetched_at): exact repeats inside a delivery removed."""
    return feed.dropDuplicates(["reviewId", "fetched_at"])


# Checks of a landed feed row, in the order their failure is reported.
FEED_CHECKS = ("missing_id", "bad_score", "missing_time", "missing_fetch")


def feed_rejection_reason(df: DataFrame) -> F.Column:
    """First failed check of a feed row, or null when the row is valid."""
    rid = F.col("reviewId")
    score = F.col("score")
    return (F.when(rid.isNull() | (strip_whitespace(rid) == ""), F.lit("missing_id"))
            .when(score.isNull() | ~score.between(1, 5), F.lit("bad_score"))
            .when(F.col("at").isNull(), F.lit("missing_time"))
            .when(F.col("fetched_at").isNull(), F.lit("missing_fetch")))


def feed_validate(feed: DataFrame):
    """Split landed rows into (valid rows, quarantined rows with ``reason``)."""
    tagged = feed.withColumn("reason", feed_rejection_reason(feed))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def to_history_rows(feed_rows: DataFrame, extra=()) -> DataFrame:
    """Feed rows in the stored shape: twelve review columns, app_id, review_month.

    ``extra`` names feed columns carried along unchanged after those.
    """
    cols = {v: F.col(k) for k, v in FEED_TO_HISTORY.items()}
    out = []
    for c in REVIEW_COLUMNS:
        if c in cols:
            out.append(cols[c].alias(c))
        elif c in feed_rows.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return feed_rows.select(*out, "app_id", month_start("at").alias("review_month"), *extra)


def overlap_keys(batch: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Distinct (review_id, user_name) pairs present in both the batch and the store.

    ``stored_pairs`` has columns review_id and user_name.  Names compare
    exactly and a null name matches a null name.
    """
    pairs = batch.select(F.col("reviewId").alias("b_id"), F.col("userName").alias("b_name")).distinct()
    cond = (F.col("review_id") == F.col("b_id")) & F.col("user_name").eqNullSafe(F.col("b_name"))
    return stored_pairs.select("review_id", "user_name").join(pairs, cond, "left_semi").distinct()


def new_review_filter(batch: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Batch rows that are new by the name rule.

    A row is dropped when its id or its display name (null included) occurs
    among the re-fetched reviews, so a new review sharing a name with a
    re-fetched one is lost and a stored id under a new name comes back.
    Repeats inside the batch all survive.
    """
    overlap = overlap_keys(batch, stored_pairs)
    ids = overlap.select(F.col("review_id").alias("_oid")).distinct()
    names = overlap.select(F.col("user_name").alias("_oname")).distinct()
    return (batch.join(ids, F.col("reviewId") == F.col("_oid"), "left_anti")
            .join(names, F.col("userName").eqNullSafe(F.col("_oname")), "left_anti"))


def lost_review_audit(batch: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """New reviews the name rule would drop because their name matches a re-fetched one."""
    names = overlap_keys(batch, stored_pairs).select(F.col("user_name").alias("_oname")).distinct()
    return (new_review_filter_by_id(batch, stored_pairs)
            .join(names, F.col("userName").eqNullSafe(F.col("_oname")), "left_semi")
            .select("reviewId", "userName", "app_id", "fetched_at"))


def new_review_filter_by_id(batch: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Batch rows whose review id was never stored (``stored_ids.review_id``).

    Stored ids are semi-joined with the batch's ids first, so that only ids of
    the batch reach the final join and a small batch never shuffles the store.
    The ids found are dealt out anew, which ends the stage: a large batch makes
    every join sort, and no task should hold the sorts of all joins at once.
    """
    ids = batch.select(F.col("reviewId").alias("_bid")).distinct()
    seen = (stored_ids.join(ids, F.col("review_id") == F.col("_bid"), "left_semi")
            .select(F.col("review_id").alias("_sid")).hint("rebalance", "_sid"))
    return batch.join(seen, F.col("reviewId") == F.col("_sid"), "left_anti")


def first_delivery(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """``columns`` of each review's row from its earliest fetch (any copy if several)."""
    row = F.struct(*[F.col(c) for c in columns])
    return (feed.groupBy("reviewId").agg(F.min_by(row, F.col("fetched_at")).alias("r"))
            .select("r.*"))


def latest_delivery(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """``columns`` of each review's row from its latest fetch (any copy if several)."""
    row = F.struct(*[F.col(c) for c in columns])
    return (feed.groupBy("reviewId").agg(F.max_by(row, F.col("fetched_at")).alias("r"))
            .select("r.*"))


def newest_reviews(feed: DataFrame, n: int = 5000) -> DataFrame:
    """The newest ``n`` distinct reviews of each app and locale.

    Each review is taken from its latest fetch; ranking is by review time
    descending, then review id.  Reviews are ranked within 64 parts of each
    locale first, so a hot app is spread over tasks and the final ranking
    sees at most ``64 * n`` rows of it.
    """
    newest = (F.col("at").desc(), F.col("reviewId"))
    locale = ("app_id", "lang", "country")
    parts = Window.partitionBy(*locale, "_part").orderBy(*newest)
    columns = ("reviewId", "userName", "content", "score", "at", *locale)
    latest = (latest_delivery(feed, columns).withColumn("_part", F.pmod(F.hash("reviewId"), F.lit(64)))
              .withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= n))
    return (latest.withColumn("rank", F.row_number().over(Window.partitionBy(*locale).orderBy(*newest)))
            .where(F.col("rank") <= n)
            .select("app_id", "lang", "country", F.col("reviewId").alias("review_id"),
                    F.col("userName").alias("user_name"), "content", "score",
                    F.col("at").alias("reviewed_at"), F.col("rank").cast("int").alias("rank")))


def newest_per_delivery(feed: DataFrame, n: int = 5000) -> DataFrame:
    """The newest ``n`` rows of each delivery by review time (ties by id)."""
    w = Window.partitionBy(*DELIVERY_KEYS).orderBy(F.col("at").desc(), F.col("reviewId"))
    return feed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def review_versions(feed: DataFrame) -> DataFrame:
    """Version history of each review across deliveries.

    A version starts at the first fetch and whenever text, score or review
    time differs from the previous fetch (nulls compare equal).  Thumbs and
    replies do not make versions.
    """
    fetches = feed.dropDuplicates(["reviewId", "fetched_at"]).select(
        "reviewId", "fetched_at", "content", "score", "at")
    w = Window.partitionBy("reviewId").orderBy("fetched_at")
    same = (F.lag("content").over(w).eqNullSafe(F.col("content"))
            & F.lag("score").over(w).eqNullSafe(F.col("score"))
            & F.lag("at").over(w).eqNullSafe(F.col("at")))
    starts = (fetches.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_same", same)
              .where(F.col("_first") | ~F.col("_same")))
    wv = Window.partitionBy("reviewId").orderBy("fetched_at")
    return starts.select(
        F.col("reviewId").alias("review_id"),
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        "content", "score", F.col("at").alias("reviewed_at"))


def late_review_report(feed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per app: reviews, late reviews, and the max and mean days from review to first fetch."""
    first = first_delivery(feed, ("app_id", "at", "fetched_at")).select(
        "app_id", F.datediff(F.to_date("fetched_at"), F.to_date("at")).alias("delay_days"))
    return (first.groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("delay_days") > late_days).alias("late_reviews"),
                 F.max("delay_days").cast("int").alias("max_delay_days"),
                 F.avg("delay_days").alias("mean_delay_days")))


def delivery_overlap_stats(feed: DataFrame, known_ids: DataFrame, late_seconds: int = 172800) -> DataFrame:
    """Per delivery: rows, distinct reviews, new and re-fetched reviews, late new ones.

    A review is new in a delivery when it is not in ``known_ids`` (column
    review_id) and no delivery fetched it earlier.
    """
    per_review = (feed.groupBy(*DELIVERY_KEYS, "reviewId")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at")))
    first_fetch = (feed.groupBy("reviewId").agg(F.min("fetched_at").alias("_first"))
                   .join(known_ids.select(F.col("review_id").alias("reviewId")), "reviewId", "left_anti"))
    flagged = per_review.join(first_fetch, "reviewId", "left")
    is_new = F.col("_first").isNotNull() & (F.col("fetched_at") == F.col("_first"))
    lag_s = F.timestamp_diff("SECOND", F.col("at"), F.col("fetched_at"))
    return (flagged.groupBy(*DELIVERY_KEYS)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("reviews"),
                 F.count_if(is_new).alias("new_reviews"),
                 F.count_if(is_new & (lag_s > late_seconds)).alias("late_reviews"))
            .select(*DELIVERY_KEYS, "rows", "reviews", "new_reviews",
                    (F.col("reviews") - F.col("new_reviews")).alias("refetched"), "late_reviews"))


def merge_latest(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert deliveries into a current-state table keyed by review id.

    ``current`` has the stored columns plus ``last_fetched_at``.  The latest
    fetch of a review replaces every review column; translation and topic
    keep their stored values (null for reviews new to the table).
    """
    latest = to_history_rows(latest_delivery(feed), extra=["fetched_at"])
    feed_cols = [c for c in REVIEW_COLUMNS if c not in ("content_english", "topic")] + ["app_id"]
    f = latest.select(*[F.col(c).alias(f"f_{c}") for c in feed_cols], F.col("fetched_at").alias("f_fetched"))
    joined = current.join(f, F.col("review_id") == F.col("f_review_id"), "full")
    # A delivery that arrives late must not bring back an older text.
    has_feed = (F.col("f_review_id").isNotNull()
                & (F.col("last_fetched_at").isNull() | (F.col("f_fetched") >= F.col("last_fetched_at"))))

    def pick(c):
        return F.when(has_feed, F.col(f"f_{c}")).otherwise(F.col(c)).alias(c)

    out = []
    for c in REVIEW_COLUMNS:
        out.append(pick(c) if c in feed_cols else F.col(c))
    out.append(pick("app_id"))
    out.append(F.greatest(F.col("last_fetched_at"), F.col("f_fetched")).alias("last_fetched_at"))
    return joined.select(*out)


def history_current_state(history: DataFrame) -> DataFrame:
    """Initial current-state table: each review's last stored row by review time."""
    row = F.struct(*[F.col(c) for c in (*REVIEW_COLUMNS, "app_id")])
    # Equal review times are broken in favour of enriched rows, then by name.
    order = F.struct("reviewed_at", F.col("content_english").isNotNull(), F.col("topic").isNotNull(), "user_name")
    return (history.groupBy("review_id").agg(F.max_by(row, order).alias("r"))
            .select("r.*", F.lit(None).cast("timestamp_ntz").alias("last_fetched_at")))


def reply_latency_report(feed: DataFrame) -> DataFrame:
    """Developer replies per app and review month, from each review's latest fetch.

    reviews, replied (a reply exists), reply_rate (percent), and the median and
    90th percentile of the hours from the review to its reply.  An edit moves a
    review's time, so month and hours count from its time at the first fetch.
    """
    per_review = (feed.groupBy("reviewId")
                  .agg(F.min_by("at", "fetched_at").alias("at"),
                       F.max_by(F.struct("app_id", "repliedAt"), "fetched_at").alias("r"))
                  .select("at", "r.*"))
    hours = F.timestamp_diff("SECOND", F.col("at"), F.col("repliedAt")) / 3600.0
    return (per_review.groupBy("app_id", month_start("at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("repliedAt").alias("replied"),
                 F.percentile_approx(hours, [0.5, 0.9], 10000).alias("q"))
            .select("app_id", "month", "reviews", "replied",
                    (F.col("replied") / F.col("reviews") * 100.0).alias("reply_rate"),
                    F.col("q")[0].alias("median_reply_hours"), F.col("q")[1].alias("p90_reply_hours")))


def reply_effect(feed: DataFrame) -> DataFrame:
    """Per app, how reviewers revise their review after the developer's reply.

    A review is revised if its latest fetch has a review time after the first reply;
    it is compared with the latest fetch from before that reply.  Returns ``app_id``,
    ``replied`` and ``revised`` reviews, those ``raised`` and ``lowered``, and the
    mean scores before and after of those that have both (null if there are none).
    """
    replies = feed.where("repliedAt IS NOT NULL").groupBy("reviewId").agg(F.min("repliedAt").alias("reply"))
    fetch = F.struct("app_id", "at", "score")
    earlier = F.when(F.col("at") <= F.col("reply"), F.col("fetched_at"))
    reviews = (feed.select("reviewId", "app_id", "at", "score", "fetched_at").join(replies, "reviewId")
               .groupBy("reviewId").agg(F.max_by(fetch, "fetched_at").alias("after"), F.max_by(fetch, earlier).alias("before"),
                                        F.first("reply").alias("reply")))
    revised = F.col("before").isNotNull() & (F.col("after.at") > F.col("reply"))
    before, after = F.when(revised, F.col("before.score")), F.when(revised, F.col("after.score"))
    return (reviews.select("after.app_id", revised.alias("revised"), before.alias("b"), after.alias("a"))
            .groupBy("app_id").agg(F.count(F.lit(1)).alias("replied"), F.count_if("revised").alias("revised"),
                                   F.count_if(F.col("a") > F.col("b")).alias("raised"), F.count_if(F.col("a") < F.col("b")).alias("lowered"),
                                   F.avg(F.when(F.col("a").isNotNull(), F.col("b"))).alias("mean_before"),
                                   F.avg(F.when(F.col("b").isNotNull(), F.col("a"))).alias("mean_after")))
