"""Column functions and legacy-document conversions on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.functions import (
    clean_translation,
    growth,
    installs_label,
    is_valid_translation,
    normalize_topic,
    sentiment,
)
from revlens.operators import legacy as L
from revlens.operators import scorecards as SC
from revlens.operators.selection import lookback_start
from revlens.schema import BACKFILL


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_valid_translation_form(spark):
    good = ["[EN: ok]", "[EN: ok]\n", "[EN: a\nb]"]
    bad = ["[EN: ]", "[EN: a [b]]", "EN: ok", "[EN: ok]\r\n", "[en: ok]", "[EN: ok]\n\n"]
    assert _eval(spark, good, is_valid_translation) == [True] * 3
    assert _eval(spark, bad, is_valid_translation) == [False] * len(bad)


def test_clean_translation_order(spark):
    got = _eval(spark, ['[EN: "too many ads"]\n', "[EN: SCREEN: black]", "E[N:x", "E]N:x", "　[EN: x]\x1c"],
                clean_translation)
    assert got == ["too many ads", "SCRE black", "x", "EN:x", "x"]


def test_topic_normalisation_follows_list_order(spark):
    got = _eval(spark, ["[Topic: Network, Package]", "[Topic: network]", "Topic: Package.", None],
                normalize_topic)
    assert got == ["Package", "[Topic: network]", "Package", None]
    assert _eval(spark, got[:3], normalize_topic) == got[:3]


def test_sentiment_of_missing_score_is_negative(spark):
    assert _eval(spark, [4, 3, 2, None], sentiment, "int") == ["Positive", "Neutral", "Negative", "Negative"]


def test_installs_label(spark):
    assert _eval(spark, ["50.000.000+", None, "500+"], installs_label) == ["50,000,000+", None, "500+"]


def test_month_lookback_clamps_to_month_end():
    assert lookback_start("month", "2023-08-31") == dt.date(2023, 2, 28)
    assert lookback_start("week", "2024-04-30") == dt.date(2024, 2, 6)
    assert lookback_start("day", "2024-04-30") == dt.date(2024, 3, 31)


def test_refresh_label(spark):
    feed = spark.createDataFrame([("app", dt.datetime(2023, 5, 1, 2, 3, 4))],
                                 "app_id string, fetched_at timestamp_ntz")
    r = SC.refresh_marker(feed).first()
    assert r["label"] == "Monday, May 01 2023 at 09:03:04"


@pytest.fixture()
def legacy(spark):
    # Invented legacy documents: the token, its look-alikes and a real reply time.
    rows = [
        ("a" * 24, "r1", "empty", "img", "empty", 1, 0, "empty", dt.datetime(2022, 1, 5), "empty", "empty"),
        ("b" * 24, "r2", "Empty", "img", "empty box", 5, 2, "1.0", dt.datetime(2022, 2, 5), "ok",
         "2022-02-06 10:11:12"),
        ("c" * 24, "r3", " empty", "empty", "Bagus", 3, 1, "1.1", dt.datetime(2022, 3, 5), "empty", "empty"),
    ]
    return spark.createDataFrame(rows, BACKFILL)


def test_sentinel_decode_is_exact(legacy):
    got = {r["reviewId"]: r for r in L.sentinel_decode(legacy).collect()}
    assert got["r1"]["userName"] is None and got["r1"]["content"] is None and got["r1"]["repliedAt"] is None
    assert got["r2"]["userName"] == "Empty" and got["r2"]["content"] == "empty box"
    assert got["r2"]["repliedAt"] == dt.datetime(2022, 2, 6, 10, 11, 12)
    assert got["r3"]["userName"] == " empty"


def test_encode_then_decode_round_trips(spark, legacy):
    typed = L.backfill_to_history(legacy)
    encoded = L.sentinel_encode(typed.drop("review_month"))
    assert all(isinstance(v, str) for r in encoded.collect() for v in r)
    back = L.sentinel_decode(encoded, time_columns=("reviewed_at", "replied_at"))
    a = sorted(tuple(str(x) for x in r) for r in back.select("review_id", "user_name", "content_original",
                                                             "reply_content", "replied_at").collect())
    b = sorted(tuple(str(x) for x in r) for r in typed.select("review_id", "user_name", "content_original",
                                                              "reply_content", "replied_at").collect())
    assert a == b


def test_column_conform_keeps_legacy_values(legacy):
    df = L.column_conform(legacy)
    assert df.columns[:5] == ["review_id", "user_name", "user_image", "content_original", "content_english"]
    r = df.where("review_id = 'r1'").first()
    assert r["user_name"] == "empty" and r["content_english"] is None and r["replied_at"] == "empty"


def test_history_union_counts_both(spark, legacy):
    hist = L.backfill_to_history(legacy).withColumn("app_id", F.lit("app"))
    u = L.history_union(hist, legacy)
    assert u.count() == 6
    assert sorted(r[0] for r in u.groupBy("source").count().select("count").collect()) == [3, 3]


def test_wide_app_view(spark):
    # Invented snapshot of two apps.
    latest = spark.createDataFrame(
        [("a", "App A", "Dev", "Video", "1.000+", 1000, 4.5, 10, 5, "1.0"),
         ("b", "App B", "Dev", "Video", None, 500, None, 3, 1, "2.0")],
        "app_id string, title string, developer string, genre string, installs string, min_installs bigint, "
        "score double, ratings bigint, reviews bigint, version string")
    wide = {r["attribute"]: (r["App A"], r["App B"]) for r in SC.app_info_transpose(latest, wide=True).collect()}
    assert wide["score"] == ("4.5", None) and wide["installs"] == ("1.000+", None)
    assert len(SC.app_info_transpose(latest).collect()) == 18
    alike = SC.app_info_transpose(latest.withColumn("title", F.lit("App A")), wide=True)
    assert sorted(alike.columns) == ["App A (a)", "App A (b)", "attribute"]
    assert {r["attribute"]: r["App A (b)"] for r in alike.collect()}["version"] == "2.0"


def test_growth_and_topics_with_other_rules_for_odd_values(spark):
    row = spark.range(1).select(growth(F.lit(3), F.lit(0), "null").alias("g"), growth(F.lit(3), F.lit(2), "null").alias("h"),
                                growth(F.lit(3), F.lit(0)).alias("i"), normalize_topic(F.lit("[Topic: Login]"), unmatched="Others").alias("t"),
                                normalize_topic(F.lit("Topic: Package."), unmatched="Others").alias("u"),
                                normalize_topic(F.lit(None), unmatched="Others").alias("v")).first()
    assert tuple(row) == (None, 50.0, float("inf"), "Others", "Package", None)
