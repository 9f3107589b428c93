"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from revlens.plans import jobs
from revlens.sources.tables import Tables


def test_reviewer_counts_within_five_percent(spark, sf001):
    got = {(r["app_id"], r["month"]): r["reviewers"] for r in jobs.approx_reviewer_counts(spark, sf001).collect()}
    feed = Tables(spark, sf001).feed().where(F.col("userName").isNotNull())
    exact = (feed.groupBy("app_id", F.trunc(F.to_date("at"), "month").alias("month"))
             .agg(F.count_distinct("userName").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r["app_id"], r["month"])] - r["n"]) <= 0.05 * r["n"]


def test_length_quantiles_within_one_percent_rank(spark, sf001):
    got = {r["app_id"]: r for r in jobs.approx_review_length_quantiles(spark, sf001).collect()}
    texts = Tables(spark, sf001).history().where(F.col("content_original").isNotNull())
    lengths = {}
    for r in texts.select("app_id", F.length("content_original").alias("n")).collect():
        lengths.setdefault(r["app_id"], []).append(r["n"])
    for app, xs in lengths.items():
        xs.sort()
        n = len(xs)
        assert got[app]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[app][col]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
