"""Writers for the review store and its side tables.

All writes go through Spark's file commit protocol: task files are staged
and only become visible when the job commits, so a failed write leaves no
partial data that readers would pick up.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import schema as S


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` once as Parquet at ``path`` and return it read back.

    Cuts the lineage: later steps read the staged files instead of
    recomputing joins, and a lost executor re-reads files instead of
    re-running the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_reviews(rows: DataFrame, path: str, max_records_per_file: int | None = None) -> int:
    """Append stored-shape review rows to the history at ``path``, by month.

    Never overwrites; an empty input writes nothing (not even an empty
    partition).  Returns the number of rows appended.  ``rows`` should be
    staged (see :func:`stage`) so counting and writing read the same files.
    A ``fetched_at`` column is stored along.  Rows of a month go to few files.
    """
    finish_rewrites(rows.sparkSession, path)
    n = rows.count()
    if n == 0:
        return 0
    columns = [c for c in S.STORED.fieldNames() if c in rows.columns]
    writer = rows.select(*columns).hint("rebalance", "review_month").write.mode("append").partitionBy("review_month")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)
    return n


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned history at ``path``; empty, with its declared schema, before the first write."""
    return _read_or_empty(spark, path, S.HISTORY)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_store`, with the time each row was fetched (null if unknown)."""
    return _read_or_empty(spark, path, S.STORED)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger of model calls, with the digest of the text each was about; empty before the first call."""
    return _read_or_empty(spark, path, S.STORED_CALLS)


def _read_or_empty(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(declared).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)


def overwrite_partitions(rows: DataFrame, path: str, partition_cols=("review_month",)) -> None:
    """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and total size of the files of each ``review_month`` at ``path``, from the listing alone."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.groupBy(F.col("review_month").cast("date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))


REWRITES = T.StructType([T.StructField("rewrite", T.StringType()), T.StructField("done", T.BooleanType()),
                         T.StructField("review_month", T.DateType()), T.StructField("n_files", T.LongType())])


def rewrite_months(rows: DataFrame, months: list, path: str, file_bytes: int = 128 << 20) -> None:
    """Replace all rows of some months of the history by ``rows``, in files of about ``file_bytes``.

    Months without a row in ``rows`` are emptied; other months aren't touched.
    Replacing files is not one atomic step, so the new rows and the plan are first
    written below ``<path>/_rewrites``, where readers of the history don't look.  If
    a run stops midway, the next writer finishes it from there.  The history takes
    one writer at a time.
    """
    spark = rows.sparkSession
    finish_rewrites(spark, path)
    if not months:
        return
    name = uuid.uuid4().hex
    staged = f"{path}/_rewrites/{name}"
    columns = [c for c in S.STORED.fieldNames() if c in rows.columns]
    rows.select(*columns).hint("rebalance", "review_month").write.partitionBy("review_month").parquet(staged)
    sizes = {r.review_month: r.n_bytes for r in month_files(spark, staged).collect()} if _read_or_empty(
        spark, staged, S.STORED).limit(1).count() else {}
    plan = [(name, False, m, max(1, sizes[m] // file_bytes) if m in sizes else 0) for m in months]
    _log_rewrite(spark, path, plan)
    finish_rewrites(spark, path)
    # The staged copy is no longer needed; an empty table takes its place.
    spark.createDataFrame([], S.STORED).write.mode("overwrite").parquet(staged)


def _log_rewrite(spark: SparkSession, path: str, rows: list) -> None:
    spark.createDataFrame(rows, REWRITES).coalesce(1).write.mode("append").parquet(f"{path}/_rewrites/log")


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Do what planned rewrites of the history's months have left to do; usually nothing."""
    log = _read_or_empty(spark, f"{path}/_rewrites/log", REWRITES)
    for (name,) in log.groupBy("rewrite").agg(F.max("done").alias("done")).where("NOT done").select("rewrite").collect():
        plan = log.where(F.col("rewrite") == name).select("review_month", "n_files")
        files = {r.review_month: r.n_files for r in plan.collect()}
        if any(files.values()):
            rows = spark.read.schema(S.STORED).parquet(f"{path}/_rewrites/{name}").join(F.broadcast(plan), "review_month")
            part = F.pmod(F.xxhash64(*[c for c in S.STORED.fieldNames() if c != "review_month"]), F.col("n_files"))
            overwrite_partitions(rows.repartition(sum(files.values()), "review_month", part).select(*S.STORED.fieldNames()), path)
        for month in (m for m, n in files.items() if not n):
            empty = spark.createDataFrame([], S.STORED).drop("review_month")
            empty.write.mode("overwrite").parquet(f"{path}/review_month={month}")
        _log_rewrite(spark, path, [(name, True, None, None)])


def upsert_freshness(markers: DataFrame, path: str) -> None:
    """Upsert one freshness row per dataset; a marker older than the stored one changes nothing."""
    stored = (_read_or_empty(markers.sparkSession, path, S.FRESHNESS)
              .select("dataset", F.col("refreshed_at").alias("_stored")))
    newer = (markers.join(stored, "dataset", "left")
             .where(F.col("_stored").isNull() | (F.col("refreshed_at") >= F.col("_stored"))))
    overwrite_partitions(newer.select("refreshed_at", "label", "dataset"), path, ("dataset",))


def read_freshness(spark: SparkSession, path: str) -> DataFrame:
    """The freshness table: dataset, refreshed_at, label."""
    return spark.read.schema(S.FRESHNESS).parquet(path).select("dataset", "refreshed_at", "label")


def append_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows (with their ``reason``) to the quarantine table."""
    rows.write.mode("append").parquet(path)


def write_version(state: DataFrame, path: str, version: int) -> None:
    """Write a complete version of a state table as partition ``version``.

    The version becomes visible in one job commit, so readers see either
    the previous state or the new one, never a mix.  Writing a version again,
    as a replayed batch does, replaces it.
    """
    overwrite_partitions(state.withColumn("version", F.lit(int(version)).cast("bigint")), path, ("version",))


def read_version(spark: SparkSession, path: str, declared, version: int) -> DataFrame:
    """One version of a versioned state table (partition pruned)."""
    versioned = T.StructType(list(declared.fields) + [T.StructField("version", T.LongType())])
    return (spark.read.schema(versioned).parquet(path)
            .where(F.col("version") == F.lit(int(version)).cast("bigint")).drop("version"))


def read_latest_version(spark: SparkSession, path: str, declared, below: int | None = None) -> DataFrame | None:
    """Latest complete version of a versioned state table (``below`` a number, if given), or None."""
    try:
        versioned = T.StructType(list(declared.fields) + [T.StructField("version", T.LongType())])
        df = spark.read.schema(versioned).parquet(path)
    except Exception as exc:  # a path that does not exist yet means no version
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if below is not None:
        df = df.where(F.col("version") < below)
    latest = df.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return df.where(F.col("version") == F.lit(latest)).drop("version")
