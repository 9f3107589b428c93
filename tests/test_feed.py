"""Delivery operators on small invented batches."""

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import feed as FD
from revlens.operators import scorecards as SC
from revlens.schema import FEED

T0 = dt.datetime(2024, 5, 2, 2, 0, 0)


def _feed(spark, rows):
    full = [(rid, name, None, text, score, 0, None, at, None, None, "app", "id", "id", fetched)
            for rid, name, text, score, at, fetched in rows]
    return spark.createDataFrame(full, FEED)


def test_name_rule_and_id_rule(spark):
    # Invented store and batch reproducing each case of the name rule.
    stored = spark.createDataFrame([("a", "Ani"), ("b", "Budi"), ("c", "Citra"), ("g", None)],
                                   "review_id string, user_name string")
    at = dt.datetime(2024, 5, 1)
    batch = _feed(spark, [("a", "Ani", "x", 5, at, T0), ("d", "Ani", "x", 5, at, T0), ("e", "Budi", "x", 5, at, T0),
                          ("c", "Cici", "x", 5, at, T0), ("f", "Fajar", "x", 5, at, T0),
                          ("f", "Fajar", "x", 5, at, T0), ("g", None, "x", 5, at, T0), ("h", None, "x", 5, at, T0)])
    by_name = sorted(r["reviewId"] for r in FD.new_review_filter(batch, stored).collect())
    assert by_name == ["c", "e", "f", "f"]
    by_id = sorted(r["reviewId"] for r in FD.new_review_filter_by_id(batch, stored).collect())
    assert by_id == ["d", "e", "f", "f", "h"]
    lost = sorted(r["reviewId"] for r in FD.lost_review_audit(batch, stored).collect())
    assert lost == ["d", "h"]
    keys = sorted((r["review_id"], r["user_name"] or "") for r in FD.overlap_keys(batch, stored).collect())
    assert keys == [("a", "Ani"), ("g", "")]


def test_versions_track_edits_and_returns(spark):
    at1, at2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 3)
    day = dt.timedelta(days=1)
    # Invented re-fetches: unchanged, edited, thumbs-only change, edited back.
    rows = [("r", "u", "jelek", 1, at1, T0), ("r", "u", "jelek", 1, at1, T0 + day),
            ("r", "u", "bagus", 5, at2, T0 + 2 * day), ("r", "u", "bagus", 5, at2, T0 + 3 * day),
            ("r", "u", "jelek", 1, at1, T0 + 4 * day), ("r", "u", "jelek", 1, at1, T0 + 4 * day)]
    got = [(r["version"], r["valid_from"], r["valid_to"], r["content"])
           for r in FD.review_versions(_feed(spark, rows)).orderBy("version").collect()]
    assert got == [(1, T0, T0 + 2 * day, "jelek"), (2, T0 + 2 * day, T0 + 4 * day, "bagus"),
                   (3, T0 + 4 * day, None, "jelek")]


def test_newest_reviews_ranks_latest_fetch(spark):
    at = dt.datetime(2024, 5, 1)
    rows = [(f"r{i}", "u", "t", 5, at + dt.timedelta(hours=i % 3), T0) for i in range(9)]
    rows.append(("r0", "u", "edited", 4, at + dt.timedelta(hours=5), T0 + dt.timedelta(days=1)))
    got = FD.newest_reviews(_feed(spark, rows), n=4).orderBy("rank").collect()
    assert [r["review_id"] for r in got] == ["r0", "r2", "r5", "r8"]
    assert got[0]["content"] == "edited"


def test_delivery_stats(spark):
    at = dt.datetime(2024, 4, 1)
    rows = [("n1", "u", "t", 5, at, T0), ("n1", "u", "t", 5, at, T0), ("k1", "u", "t", 5, at, T0),
            ("n1", "u", "t", 5, at, T0 + dt.timedelta(days=1)), ("n2", "u", "t", 5, T0, T0 + dt.timedelta(days=1))]
    known = spark.createDataFrame([("k1",)], "review_id string")
    got = {r["fetched_at"]: (r["rows"], r["reviews"], r["new_reviews"], r["refetched"], r["late_reviews"])
           for r in FD.delivery_overlap_stats(_feed(spark, rows), known).collect()}
    assert got == {T0: (3, 2, 1, 1, 1), T0 + dt.timedelta(days=1): (2, 2, 1, 1, 0)}


def test_validation_partitions_rows(spark):
    at = dt.datetime(2024, 5, 1)
    rows = [("ok", "u", "t", 5, at, T0), ("  ", "u", "t", 5, at, T0), ("s", "u", "t", 9, at, T0),
            ("s2", "u", "t", None, at, T0), ("t", "u", "t", 3, None, T0), ("f", "u", "t", 3, at, None)]
    valid, bad = FD.feed_validate(_feed(spark, rows))
    assert [r["reviewId"] for r in valid.collect()] == ["ok"]
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_score", "bad_score", "missing_fetch",
                                                          "missing_id", "missing_time"]


def test_global_rank_matches_sorted_order(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"id{rnd.randint(0, 50)}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 30)))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "review_id string, reviewed_at timestamp_ntz").repartition(7)
    ranked = SC.global_rank(df, [F.col("reviewed_at").desc(), F.col("review_id")], partitions=5)
    got = [(r["review_id"], r["reviewed_at"]) for r in ranked.orderBy("rank").collect()]
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 501))
    assert got == sorted(rows, key=lambda x: (-x[1].timestamp(), x[0]))
