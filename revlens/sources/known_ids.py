"""The ids of all stored reviews in a table bucketed by id.

Looking for a batch's reviews in the history reads the id of every stored row and,
if the batch is large, shuffles them.  Here equal ids already lie in one bucket, so
only the batch is shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import new_work_dir
from revlens.sources import sinks


class KnownIds:
    """The id table at ``path``, in ``buckets`` buckets; both must stay the same for all runs.

    With fewer buckets than ``spark.sql.shuffle.partitions``, Spark prefers to shuffle
    the table after all, so take at least as many.  Spark reads buckets only from
    tables of its catalog, so each session registers the folder there.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 200):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"known_ids_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (review_id STRING) USING parquet "
                  f"CLUSTERED BY (review_id) SORTED BY (review_id) INTO {int(buckets)} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        """One row, ``review_id``, for each stored row."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, rows: DataFrame) -> None:
        """Add the ids of rows that were appended to the history."""
        rows.select("review_id").repartition(self.buckets, "review_id").write.insertInto(self.name)

    def follow(self, history_path: str) -> DataFrame:
        """Add what the history has and the table lacks, and return the table.

        Counting rows takes no more than file footers, so this is cheap if both agree.
        If they don't, as after a run that was stopped, missing ids are looked up.
        """
        stored = sinks.read_store(self.spark, history_path).select("review_id")
        if stored.count() != self.read().count():
            count = lambda ids, name: ids.where("review_id IS NOT NULL").groupBy("review_id").agg(F.count(F.lit(1)).alias(name))
            missing = count(stored, "n").join(count(self.read(), "have"), "review_id", "left")
            missing = missing.where("n > coalesce(have, 0)").select("review_id", F.explode(F.sequence(
                F.coalesce("have", F.lit(0)) + 1, F.col("n"))))
            self.add(sinks.stage(missing, new_work_dir(self.spark, "missing_ids")))
        return self.read()
