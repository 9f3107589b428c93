"""Row filters and projections: narrow operators, no shuffle."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import (
    clean_translation,
    installs_label,
    is_valid_translation,
    normalize_topic,
    sentiment,
)
from revlens.schema import FEED_REVIEW_COLUMNS, TOPICS
from revlens.sources.tables import history_in_range


def low_score_filter(df: DataFrame, max_score: int = 3) -> DataFrame:
    """Negative and neutral reviews, the ones sent to enrichment."""
    return df.where(F.col("score").isNotNull() & (F.col("score") <= max_score))


def label_slice(df: DataFrame, label: str, column: str = "topic") -> DataFrame:
    """Rows carrying exactly ``label`` in ``column`` (case-sensitive, untrimmed)."""
    return df.where(F.col(column) == F.lit(label))


def sentiment_label(df: DataFrame) -> DataFrame:
    """Sentiment of each review from its star score."""
    return df.select("review_id", "score", sentiment("score").alias("sentiment"))


def translation_clean(df: DataFrame) -> DataFrame:
    """Display form of each stored translation."""
    return (df.where(F.col("content_english").isNotNull())
            .select("review_id", "content_english",
                    clean_translation("content_english").alias("clean")))


def language_projection(df: DataFrame, language: str = "english", topics=TOPICS) -> DataFrame:
    """Topic review lists in the chosen language.

    ``english`` shows the cleaned translation, ``original`` the stored text.
    """
    if language == "english":
        content = clean_translation("content_english")
    elif language == "original":
        content = F.col("content_original")
    else:
        raise ValueError(f"language must be 'english' or 'original', not {language!r}")
    return (df.where(F.col("topic").isin(*topics))
            .select("review_id", "topic", "reviewed_at", "score", content.alias("content")))


def invalid_translations(df: DataFrame) -> DataFrame:
    """Stored translations that are not in the requested ``[EN: text]`` form."""
    c = F.col("content_english")
    return df.where(c.isNotNull() & ~is_valid_translation(c)).select("review_id", "content_english")


def topic_normalize(df: DataFrame, topics=TOPICS, unmatched: str | None = None) -> DataFrame:
    """Map each stored topic reply to the first known topic it names; others to ``unmatched``, if given."""
    return (df.where(F.col("topic").isNotNull())
            .select("review_id", F.col("topic").alias("raw_topic"),
                    normalize_topic("topic", topics, unmatched).alias("topic")))


def installs_normalize(app_info: DataFrame) -> DataFrame:
    """Install labels with comma thousands separators, as the scorecard shows them."""
    return app_info.select("app_id", "fetched_at", "installs",
                           installs_label("installs").alias("installs_label"))


def range_bounds(start, end, spill_days: int = 1):
    """Inclusive datetime bounds of a dashboard range.

    From ``start`` 00:00:00 through ``end`` 23:59:59 plus ``spill_days``
    whole days (the dashboard loads the day after the end date too).
    """
    start = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    lo = _dt.datetime.combine(start, _dt.time(0, 0, 0))
    hi = _dt.datetime.combine(end, _dt.time(23, 59, 59)) + _dt.timedelta(days=spill_days)
    return lo, hi


def review_range_scan(df: DataFrame, start, end, spill_days: int = 1) -> DataFrame:
    """Stored reviews of a date range, as the dashboard loads them.

    The month predicate added alongside the time range lets a
    month-partitioned table skip partitions outside the range.
    """
    lo, hi = range_bounds(start, end, spill_days)
    return history_in_range(df, lo, hi)


def lookback_start(period: str, today) -> _dt.date:
    """Default report start for a period ending ``today``.

    30 days for ``day``, 12 weeks for ``week`` and 6 calendar months for
    ``month``, clamped to the month's last day.
    """
    today = _dt.date.fromisoformat(today) if isinstance(today, str) else today
    if period == "day":
        return today - _dt.timedelta(days=30)
    if period == "week":
        return today - _dt.timedelta(weeks=12)
    if period == "month":
        y, m = divmod(today.month - 1 - 6, 12)
        year, month = today.year + y, m + 1
        nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
        last = (nxt - _dt.timedelta(days=1)).day
        return _dt.date(year, month, min(today.day, last))
    raise ValueError(f"unknown period {period!r}")


def period_lookback(df: DataFrame, today, periods=("day", "week", "month")) -> DataFrame:
    """Rows of each period's default range ending ``today``, tagged by period.

    One pruned scan of the widest range; each row is then emitted once per
    period whose range holds it.
    """
    starts = {p: lookback_start(p, today) for p in periods}
    rows = review_range_scan(df, min(starts.values()), today, spill_days=1)
    lo = {p: range_bounds(s, today)[0] for p, s in starts.items()}
    tags = F.array(*[
        F.when(F.col("reviewed_at") >= F.lit(lo[p]),
               F.struct(F.lit(p).alias("period"), F.lit(starts[p]).alias("start_date")))
        for p in periods
    ])
    return (rows.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t"),
                        "review_id", "reviewed_at")
            .select("t.period", "t.start_date", "review_id", "reviewed_at"))


def feed_locale(feed: DataFrame, app_id: str, lang: str, country: str) -> DataFrame:
    """Review records of one app and locale, under the feed's own names."""
    return (feed.where((F.col("app_id") == app_id) & (F.col("lang") == lang)
                       & (F.col("country") == country))
            .select(*FEED_REVIEW_COLUMNS, "fetched_at"))
