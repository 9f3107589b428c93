"""Table readers with declared schemas.

A *table folder* holds one Parquet table per name (``<name>.parquet``, a
file or a folder of files, possibly partitioned).  Every reader declares its
schema, so nothing is inferred and column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema as S


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, declared) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema."""
    return spark.read.schema(declared).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed review deliveries (one row per review per fetch)."""
    return read_table(spark, path, S.FEED)


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed deliveries written as JSON lines by a scraper."""
    return spark.read.schema(S.FEED).json(path)


def _as_datetime(value, end_of_day: bool = False):
    if value is None or isinstance(value, _dt.datetime):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    if end_of_day:
        return _dt.datetime.combine(value, _dt.time(23, 59, 59))
    return _dt.datetime.combine(value, _dt.time(0, 0, 0))


def read_history(spark: SparkSession, path: str, lo=None, hi=None) -> DataFrame:
    """The stored review history.

    With ``lo``/``hi`` (datetimes, both inclusive) the rows are limited to
    that ``reviewed_at`` range, and the matching ``review_month`` predicate is
    added so a month-partitioned table prunes whole partitions before any
    file is opened.
    """
    df = read_table(spark, path, S.HISTORY)
    return history_in_range(df, lo, hi)


def history_in_range(df: DataFrame, lo=None, hi=None) -> DataFrame:
    """Restrict stored reviews to ``lo <= reviewed_at <= hi`` with month pruning."""
    if lo is not None:
        lo = _as_datetime(lo)
        df = df.where((F.col("review_month") >= F.lit(lo.date().replace(day=1)))
                      & (F.col("reviewed_at") >= F.lit(lo)))
    if hi is not None:
        hi = _as_datetime(hi)
        df = df.where((F.col("review_month") <= F.lit(hi.date().replace(day=1)))
                      & (F.col("reviewed_at") <= F.lit(hi)))
    return df


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Legacy full-scrape documents, as stored ('empty' for missing values)."""
    return read_table(spark, path, S.BACKFILL)


def read_model_calls(spark: SparkSession, path: str) -> DataFrame:
    """Ledger of model requests and replies."""
    return read_table(spark, path, S.MODEL_CALLS)


def read_topic_labels(spark: SparkSession, path: str) -> DataFrame:
    """Human topic labels."""
    return read_table(spark, path, S.TOPIC_LABELS)


def read_app_info(spark: SparkSession, path: str) -> DataFrame:
    """Store-page snapshots of the apps."""
    return read_table(spark, path, S.APP_INFO)


class Tables:
    """The tables of one table folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("review_feed"))

    def history(self, lo=None, hi=None) -> DataFrame:
        return read_history(self.spark, self.path("review_history"), lo, hi)

    def backfill(self) -> DataFrame:
        return read_backfill(self.spark, self.path("review_backfill"))

    def model_calls(self) -> DataFrame:
        return read_model_calls(self.spark, self.path("model_calls"))

    def topic_labels(self) -> DataFrame:
        return read_topic_labels(self.spark, self.path("topic_labels"))

    def app_info(self) -> DataFrame:
        return read_app_info(self.spark, self.path("app_info"))
