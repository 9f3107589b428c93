"""Legacy document shapes: the 'empty' sentinel and the backfill layout.

The original store kept every missing value as the string ``'empty'`` and
the one-off backfill used the scraper's camelCase names.  These operators
move rows between that shape and the typed history, column by column, with
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import month_start
from revlens.schema import EMPTY_TOKEN, HISTORY, REVIEW_COLUMNS

# Scraper field names of the legacy documents and their stored names.
LEGACY_RENAMES = {
    "reviewId": "review_id",
    "userName": "user_name",
    "userImage": "user_image",
    "content": "content_original",
    "thumbsUpCount": "thumbs_up_count",
    "reviewCreatedVersion": "app_version",
    "at": "reviewed_at",
    "replyContent": "reply_content",
    "repliedAt": "replied_at",
}

LEGACY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def column_conform(df: DataFrame) -> DataFrame:
    """Bring legacy documents to the twelve review columns, in stored order.

    Drops ``_id``, renames the scraper fields and adds typed null columns
    for what the document lacks.  Values are not decoded: ``'empty'`` stays a
    string and each column keeps its stored type.
    """
    present = {LEGACY_RENAMES.get(c, c): c for c in df.columns if c != "_id"}
    types = {f.name: f.dataType for f in HISTORY.fields}
    cols = []
    for name in REVIEW_COLUMNS:
        if name in present:
            cols.append(F.col(present[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*cols)


def sentinel_decode(df: DataFrame, token: str = EMPTY_TOKEN,
                    time_columns=("repliedAt",), time_format: str = LEGACY_TIME_FORMAT) -> DataFrame:
    """Turn cells exactly equal to ``token`` into nulls and type the time columns.

    Only string columns are touched; the match is exact (``'Empty'`` or
    ``' empty'`` stay).  A text that really was ``'empty'`` becomes null, the
    accepted loss of the legacy format.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit(token))
            if f.name in time_columns:
                c = F.to_timestamp_ntz(c, F.lit(time_format))
        out.append(c.alias(f.name))
    return df.select(*out)


def sentinel_encode(df: DataFrame, token: str = EMPTY_TOKEN,
                    time_format: str = LEGACY_TIME_FORMAT) -> DataFrame:
    """Legacy export: every column as a string, with ``token`` for nulls.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, time_format)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        out.append(F.coalesce(c, F.lit(token)).alias(f.name))
    return df.select(*out)


def backfill_to_history(backfill: DataFrame, token: str = EMPTY_TOKEN) -> DataFrame:
    """Typed history rows from legacy documents, without de-duplication.

    Decodes the sentinel, parses ``repliedAt``, casts counts to int and adds
    ``review_month``.  Enrichment columns stay null.
    """
    decoded = column_conform(sentinel_decode(backfill, token))
    types = {f.name: f.dataType for f in HISTORY.fields}
    typed = decoded.select(*[F.col(c).cast(types[c]).alias(c) for c in REVIEW_COLUMNS])
    return typed.withColumn("review_month", month_start("reviewed_at"))


def history_union(history: DataFrame, backfill: DataFrame, token: str = EMPTY_TOKEN) -> DataFrame:
    """One typed collection of daily-stored and legacy rows (bag union).

    Legacy rows have no app; ``source`` tells where each row came from.
    """
    cols = list(REVIEW_COLUMNS) + ["app_id"]
    daily = history.select(*cols, F.lit("history").alias("source"))
    legacy = (backfill_to_history(backfill, token)
              .withColumn("app_id", F.lit(None).cast("string"))
              .select(*cols, F.lit("backfill").alias("source")))
    return daily.unionByName(legacy)
