"""Declared schemas and label sets.

Tables are always read with these schemas, never inferred, so a file with
drifting columns fails loudly at the boundary instead of deep in a job.
Times are naive wall-clock times (``TIMESTAMP_NTZ``).
"""

from pyspark.sql import types as T

# The six topics a low-rated review can carry, in the order in which a
# model reply is matched against them.
TOPICS = ("Advertisement", "Watching Experience", "Package", "Technical", "Network", "Others")

# Sentiment labels derived from the star score, in display order.
SENTIMENTS = ("Positive", "Neutral", "Negative")

# Report periods and their bucket rule: the day itself, the Sunday closing a
# Monday-to-Sunday week, or the last day of the month.
PERIODS = ("day", "week", "month")

# Stored value of a translation the model could not produce.
TRANSLATION_FALLBACK = "[EN: Cannot be translated]"
# Raw topic reply used when every topic call failed.
TOPIC_FALLBACK = "[Topic: Others]"

# Token standing for a missing value in legacy documents.
EMPTY_TOKEN = "empty"

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per review per daily fetch of one app and locale.
FEED = _struct(
    ("reviewId", _S), ("userName", _S), ("userImage", _S), ("content", _S),
    ("score", _I), ("thumbsUpCount", _I), ("reviewCreatedVersion", _S),
    ("at", _TS), ("replyContent", _S), ("repliedAt", _TS),
    ("app_id", _S), ("lang", _S), ("country", _S), ("fetched_at", _TS),
)
FEED_COLUMNS = tuple(FEED.fieldNames())
# The ten review columns of a delivery, without the fetch descriptors.
FEED_REVIEW_COLUMNS = FEED_COLUMNS[:10]
DELIVERY_KEYS = ("app_id", "lang", "country", "fetched_at")

# The twelve stored review columns, in stored order.
REVIEW_COLUMNS = (
    "review_id", "user_name", "user_image", "content_original", "content_english",
    "score", "thumbs_up_count", "app_version", "reviewed_at", "reply_content",
    "replied_at", "topic",
)
_REVIEW_TYPES = {
    "review_id": _S, "user_name": _S, "user_image": _S, "content_original": _S,
    "content_english": _S, "score": _I, "thumbs_up_count": _I, "app_version": _S,
    "reviewed_at": _TS, "reply_content": _S, "replied_at": _TS, "topic": _S,
}
REVIEW = _struct(*[(c, _REVIEW_TYPES[c]) for c in REVIEW_COLUMNS])

# The stored history: the review record plus its app and month partition.
HISTORY = _struct(*[(c, _REVIEW_TYPES[c]) for c in REVIEW_COLUMNS],
                  ("app_id", _S), ("review_month", _DATE))
HISTORY_COLUMNS = tuple(HISTORY.fieldNames())
# What the history's files hold: also when a row was fetched, where that is known.
STORED = T.StructType([*HISTORY.fields, T.StructField("fetched_at", _TS)])

# Legacy documents of the one-off full scrape: missing values are 'empty'.
BACKFILL = _struct(
    ("_id", _S), ("reviewId", _S), ("userName", _S), ("userImage", _S),
    ("content", _S), ("score", _L), ("thumbsUpCount", _L),
    ("reviewCreatedVersion", _S), ("at", _TS), ("replyContent", _S),
    ("repliedAt", _S),
)

# Ledger of language-model requests and replies.
MODEL_CALLS = _struct(
    ("call_id", _L), ("review_id", _S), ("task", _S), ("phase", _S),
    ("call_no", _I), ("requested_at", _TS), ("outcome", _S), ("reply", _S),
    ("error", _S), ("prompt_tokens", _I), ("completion_tokens", _I),
)

# What the ledger's files hold: also which text a call was about, where that is known.
STORED_CALLS = T.StructType([*MODEL_CALLS.fields, T.StructField("text_digest", _S)])

# Human topic labels.
TOPIC_LABELS = _struct(
    ("label_id", _L), ("review_id", _S), ("topic", _S), ("labeler", _S),
    ("labeled_at", _TS),
)

# Weekly snapshots of an app's store page.
APP_INFO = T.StructType([
    T.StructField("app_id", _S), T.StructField("fetched_at", _TS),
    T.StructField("title", _S), T.StructField("developer", _S),
    T.StructField("genre", _S), T.StructField("installs", _S),
    T.StructField("min_installs", _L), T.StructField("score", _D),
    T.StructField("ratings", _L), T.StructField("reviews", _L),
    T.StructField("histogram", T.ArrayType(_L)), T.StructField("version", _S),
    T.StructField("comments", T.ArrayType(_S)),
])

# Freshness table: one row per dataset.
FRESHNESS = _struct(("dataset", _S), ("refreshed_at", _TS), ("label", _S))

TABLE_SCHEMAS = {
    "review_feed": FEED,
    "review_history": HISTORY,
    "review_backfill": BACKFILL,
    "model_calls": MODEL_CALLS,
    "topic_labels": TOPIC_LABELS,
    "app_info": APP_INFO,
}
