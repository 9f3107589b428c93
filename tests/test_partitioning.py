"""Results do not depend on how many shuffle partitions a job runs with."""

import pytest

from revlens.plans import jobs
from tests.compare import diff_results


@pytest.mark.parametrize("name", ["rating_growth", "sentiment_series_align", "newest_first",
                                  "delivery_overlap_stats", "translation_repair"])
def test_same_rows_for_any_partition_count(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(jobs, name)(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_results(few, many) is None
