"""JSON lines as scrapers land them: what counts as a row, and what is set aside."""

import datetime as dt
import json

from revlens.operators.landing import parse_feed_lines
from revlens.schema import FEED_COLUMNS
from revlens.sources import sinks
from revlens.streaming.landed import land_feed

# An invented review.
ROW = {"reviewId": "r1", "userName": " Ayu \U0001F600 ", "userImage": None, "content": "empty", "score": 4, "thumbsUpCount": 0,
       "at": "2024-07-03 02:15:00", "app_id": "a", "lang": "id", "country": "id", "fetched_at": "2024-07-04 01:00:00"}


def changed(**values):
    return json.dumps(ROW | values)


GOOD = [json.dumps(ROW), json.dumps(ROW, ensure_ascii=False, separators=(" , ", " : ")), changed(appVersion="5", extra={"a": [1]}),
        "{}", "  " + changed(score=None, at=None) + "\t"]
BLANK = ["", "  \t ", "\r"]
BAD = [changed(score="4"), changed(score=4.5), changed(score=4.0), changed(score=2**40), changed(userName=5), changed(content={"a": 1}),
       changed(at="2024-07-03"), changed(at="2024-13-03 00:00:00"), changed(fetched_at=5), json.dumps(ROW)[:-1], json.dumps(ROW)[:40],
       json.dumps(ROW) + "x", json.dumps(ROW) * 2, json.dumps(ROW) + "," + json.dumps(ROW), f"[{json.dumps(ROW)}]", "null", "5", '"text"',
       "no json", json.dumps(ROW) + "] [", str(ROW)]


def test_lines_are_good_blank_or_bad(spark):
    lines = [*GOOD, *BLANK, None, *BAD]
    got = parse_feed_lines(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n long, line string")).orderBy("n").collect()
    assert [r.status for r in got] == ["good"] * len(GOOD) + ["blank"] * 4 + ["bad"] * len(BAD)
    want = {c: ROW.get(c) for c in FEED_COLUMNS} | {"at": dt.datetime(2024, 7, 3, 2, 15), "fetched_at": dt.datetime(2024, 7, 4, 1)}
    for r in got[:3]:
        assert {c: r[c] for c in FEED_COLUMNS} == want
    assert all(got[3][c] is None for c in FEED_COLUMNS) and got[4].score is None and got[4].content == "empty"


def test_files_are_read_and_bad_lines_quarantined_once(spark, scratch_dir):
    lines = [*GOOD, *BLANK, *BAD]
    spark.createDataFrame([(line,) for line in lines], "line string").repartition(3).write.option("lineSep", "\n").text(f"{scratch_dir}/in/a")
    for _ in range(2):
        rows = land_feed(spark, f"{scratch_dir}/in", f"{scratch_dir}/bad", batch=7)
        assert rows.columns == list(FEED_COLUMNS) and rows.count() == len(GOOD)
        aside = spark.read.parquet(f"{scratch_dir}/bad")
        assert sorted(r.line for r in aside.collect()) == sorted(BAD)
        assert aside.where("file LIKE '%/in/a/%' AND version = 7").count() == len(BAD)


def test_a_folder_without_lines(spark, scratch_dir):
    spark.createDataFrame([], "line string").write.text(f"{scratch_dir}/in")
    assert land_feed(spark, f"{scratch_dir}/in", f"{scratch_dir}/bad").count() == 0


def test_a_line_is_parsed_once_for_all_its_columns(spark, scratch_dir, monkeypatch):
    plans, stage = [], sinks.stage
    monkeypatch.setattr(sinks, "stage", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stage(df, path))
    spark.createDataFrame([(line,) for line in [*GOOD, *BLANK]], "line string").write.option("lineSep", "\n").text(f"{scratch_dir}/in")
    assert land_feed(spark, f"{scratch_dir}/in", f"{scratch_dir}/bad").count() == len(GOOD)
    # One attempt shows that the line is a single value, another gives the value.
    assert [plan.lower().replace("_", "").count("parsejson") for plan in plans] == [2]
