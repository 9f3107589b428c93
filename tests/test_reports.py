"""Report figures on a small hand-made history with hand-derived answers."""

import datetime as dt
import math

import pytest

from revlens.operators import scorecards as SC
from revlens.operators import selection as SEL
from revlens.operators import timeseries as TS
from revlens.schema import HISTORY

D = dt.datetime


def _history(spark, rows):
    full = []
    for rid, ts, score, text, topic in rows:
        full.append((rid, "user", None, text, None, score, 0, None, ts, None, None, topic, "app",
                     dt.date(ts.year, ts.month, 1)))
    return spark.createDataFrame(full, HISTORY)


# Seven invented reviews covering a missing text, same-second ties, an
# unnormalised topic and an empty February.
EDGE = [
    ("e1", D(2024, 1, 6, 10, 0, 0), 5, "bagus", None),
    ("e2", D(2024, 1, 7, 23, 59, 59), 1, "iklan", "Advertisement"),
    ("e3", D(2024, 1, 7, 0, 0, 0), 3, None, "Others"),
    ("e4", D(2024, 1, 10, 8, 0, 0), 2, "galat", "Technical"),
    ("e5", D(2024, 1, 10, 8, 0, 0), 2, "jaringan", "Network"),
    ("e6", D(2024, 1, 11, 23, 59, 59), 1, "entah", "[Topic: Login]"),
    ("e7", D(2024, 3, 1, 0, 0, 0), 4, "mantap", None),
]


@pytest.fixture()
def edge(spark):
    return _history(spark, EDGE)


def test_scorecards(edge):
    avg = SC.average_rating(edge).first()
    assert avg["average_rating"] == 2.57 and avg["scored"] == 7
    assert SC.total_reviews(edge).first()["total_reviews"] == 7
    shares = {r["sentiment"]: r["reviews"] for r in SC.sentiment_share(edge).collect()}
    assert shares == {"Positive": 2, "Neutral": 1, "Negative": 4}


def test_topic_share_uses_known_topics_only(edge):
    got = {r["topic"]: r["share"] for r in SC.topic_share(edge).collect()}
    assert got == {"Advertisement": 25.0, "Technical": 25.0, "Network": 25.0, "Others": 25.0,
                   "Watching Experience": 0.0, "Package": 0.0}


def test_newest_first_breaks_ties_by_id(edge):
    got = [r["review_id"] for r in SC.newest_first(edge).orderBy("rank").collect()]
    assert got == ["e7", "e6", "e4", "e5", "e2", "e3", "e1"]


def test_range_scan_includes_following_day(edge):
    ids = sorted(r["review_id"] for r in SEL.review_range_scan(edge, "2024-01-07", "2024-01-10").collect())
    assert ids == ["e2", "e3", "e4", "e5", "e6"]
    ids0 = sorted(r["review_id"] for r in SEL.review_range_scan(edge, "2024-01-07", "2024-01-10", 0).collect())
    assert ids0 == ["e2", "e3", "e4", "e5"]


def _trend(df, period):
    rows = TS.rating_trend(df, periods=(period,)).orderBy("bucket").collect()
    return [(r["bucket"], r["mean"], r["count"]) for r in rows]


def test_weekly_and_monthly_buckets(edge):
    weeks = _trend(edge, "week")
    assert weeks[0] == (dt.date(2024, 1, 7), 3.0, 2)
    assert weeks[1][0] == dt.date(2024, 1, 14) and math.isclose(weeks[1][1], 5 / 3) and weeks[1][2] == 3
    assert [w[1:] for w in weeks[2:8]] == [(0.0, 0)] * 6
    assert weeks[8] == (dt.date(2024, 3, 3), 4.0, 1)
    months = _trend(edge, "month")
    assert months[0][0] == dt.date(2024, 1, 31) and math.isclose(months[0][1], 14 / 6) and months[0][2] == 5
    assert months[1:] == [(dt.date(2024, 2, 29), 0.0, 0), (dt.date(2024, 3, 31), 4.0, 1)]


def test_daily_growth(spark):
    df = _history(spark, EDGE[:6])
    rows = TS.rating_growth(TS.rating_trend(df, periods=("day",))).orderBy("bucket").collect()
    got = [(r["bucket"].day, r["mean"], r["count"], r["mean_growth"], r["count_growth"]) for r in rows]
    inf = float("inf")
    assert got == [(6, 5.0, 1, 0.0, 0.0), (7, 2.0, 1, -60.0, 0.0), (8, 0.0, 0, -100.0, -100.0),
                   (9, 0.0, 0, 0.0, 0.0), (10, 2.0, 2, inf, inf), (11, 1.0, 1, -50.0, -50.0)]


def test_sentiment_trend_counts_sum_to_rows(edge):
    rows = TS.sentiment_trend(edge).collect()
    per_period = {}
    for r in rows:
        per_period[r["period"]] = per_period.get(r["period"], 0) + r["positive"] + r["neutral"] + r["negative"]
    assert per_period == {"day": 7, "week": 7, "month": 7}


def test_series_align_skips_buckets_outside_all_spans(spark):
    # Invented: a positive review in January and a negative one in March.
    df = _history(spark, [("a", D(2024, 1, 2), 5, "x", None), ("b", D(2024, 1, 4), 5, "x", None),
                          ("c", D(2024, 1, 9), 1, "x", None), ("d", D(2024, 1, 10), 1, "x", None)])
    days = sorted(r["bucket"].day for r in TS.sentiment_series_align(df, periods=("day",)).collect())
    assert days == [2, 3, 4, 9, 10]


def test_topic_top_n_limits_each_topic(edge):
    got = SC.topic_top_n(edge, 1).collect()
    assert sorted((r["topic"], r["review_id"]) for r in got) == [
        ("Advertisement", "e2"), ("Network", "e5"), ("Others", "e3"), ("Technical", "e4")]


def test_topic_row_bounds(edge):
    r = SC.topic_row_bounds(edge).first()
    assert (r["largest"], r["default_rows"]) == (1, 1)


def test_rounding_is_half_even(spark):
    df = _history(spark, [(f"r{i}", D(2024, 1, 1), s, "x", None) for i, s in enumerate([3] * 7 + [4])])
    assert SC.average_rating(df).first()["average_rating"] == 3.12
