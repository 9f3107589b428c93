"""Upkeep of the history: rebuilding, removing repeats and compacting, also when stopped midway."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from revlens.plans import store
from revlens.schema import BACKFILL, FEED, HISTORY, MODEL_CALLS
from revlens.sources import sinks
from revlens.sources.tables import Tables


def review(i, day, name="n", text="t", **more):
    at = dt.datetime(2024, *day)
    row = dict.fromkeys(HISTORY.fieldNames()) | {"review_id": i, "user_name": name, "content_original": text, "reviewed_at": at,
                                                 "thumbs_up_count": 0, "app_id": "a", "review_month": at.date().replace(day=1)}
    return tuple((row | more).values())


def write(spark, path, *appends):
    for rows in appends:
        spark.createDataFrame(rows, HISTORY).coalesce(1).write.mode("append").partitionBy("review_month").parquet(path)


def files(path):
    return {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet") and "_rewrites" not in d}


def rows(spark, path):
    return sorted(map(tuple, sinks.read_store(spark, path).collect()), key=repr)


def test_a_month_of_later_copies_is_emptied(spark, scratch_dir):
    path = f"{scratch_dir}/h"
    early, other = review("x", (1, 5)), review("y", (3, 1))
    write(spark, path, [early, other, review("y", (3, 1), "z")], [review("x", (2, 7)), review("x", (2, 8))])
    assert sorted(map(tuple, store.run_history_dedupe(spark, path).collect())) == [early, other]
    before = files(path)
    store.run_history_dedupe(spark, path)
    assert files(path) == before
    sinks.append_reviews(spark.createDataFrame([review("w", (2, 9))], HISTORY), path)
    assert len(rows(spark, path)) == 3


DAYS = [[review(f"{m}-{d}-{i}", (m, d), text=None if i else "é\n") for m in (1, 2) for i in range(3)] for d in range(1, 6)]


def test_compaction_merges_small_files_once_and_keeps_every_row(spark, scratch_dir):
    path = f"{scratch_dir}/h"
    odd_month = review("stored elsewhere", (5, 1), review_month=dt.date(2023, 12, 1))
    write(spark, path, *DAYS, DAYS[0], [odd_month])
    before, old = rows(spark, path), files(path)
    done = store.run_history_compaction(spark, path)
    assert sorted(r.review_month for r in done.collect()) == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert rows(spark, path) == before and len(files(path)) == 3 and len(files(path) & old) == 1
    compact = files(path)
    assert store.run_history_compaction(spark, path).count() == 0 and files(path) == compact


def test_large_months_are_split_by_size(spark, scratch_dir):
    path = f"{scratch_dir}/h"
    many = [[review(f"{k}-{i}", (1, 1), text=os.urandom(200).hex()) for i in range(300)] for k in range(12)]
    write(spark, path, *many)
    store.run_history_compaction(spark, path, file_bytes=400_000)
    n = len(files(path))
    assert 2 <= n <= 4 and len(rows(spark, path)) == 3600
    assert store.run_history_compaction(spark, path, file_bytes=400_000).count() == 0


@pytest.mark.parametrize("replaced", [0, 1])
def test_a_rewrite_that_stops_midway_is_finished_by_the_next_writer(spark, scratch_dir, monkeypatch, replaced):
    path = f"{scratch_dir}/h"
    write(spark, path, *DAYS)
    before, whole = rows(spark, path), sinks.overwrite_partitions

    def stops(new_rows, target, *args):
        """Replace one month or none, and lose the files of another, as a failing commit may."""
        if replaced:
            whole(new_rows.where(F.month("review_month") == 1), target)
            spark.createDataFrame([], HISTORY).drop("review_month").write.mode("overwrite").parquet(f"{target}/review_month=2024-02-01")
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_partitions", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        store.run_history_compaction(spark, path)
    monkeypatch.setattr(sinks, "overwrite_partitions", whole)
    late = review("late", (2, 20))
    sinks.append_reviews(spark.createDataFrame([late], HISTORY), path)
    assert rows(spark, path) == sorted([*before, late], key=repr)


def test_rebuild_from_nothing_again_and_after_a_stop(spark, sf001, scratch_dir, monkeypatch):
    t, path = Tables(spark, sf001), f"{scratch_dir}/h"
    build = lambda: store.run_store_rebuild(spark, t.backfill(), t.feed(), t.model_calls(), path, f"{scratch_dir}/marker")
    once, calls = store._add_missing, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        once(*args)

    monkeypatch.setattr(store, "_add_missing", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        build()
    assert rows(spark, path) and not os.path.exists(f"{scratch_dir}/marker")
    monkeypatch.setattr(store, "_add_missing", once)
    n, ids = build().count(), t.feed().select("reviewId").union(t.backfill().select("reviewId")).distinct().count()
    assert n == ids
    before = files(path)
    assert build().count() == n and files(path) == before
    assert sinks.read_freshness(spark, f"{scratch_dir}/marker").count() == t.feed().select("app_id").distinct().count()


def test_rebuild_without_rows(spark, scratch_dir):
    none = lambda schema: spark.createDataFrame([], schema)
    out = store.run_store_rebuild(spark, none(BACKFILL), none(FEED), none(MODEL_CALLS), f"{scratch_dir}/h", f"{scratch_dir}/m")
    assert out.count() == 0 and out.columns == HISTORY.fieldNames()


def test_catch_up_answers_only_rows_that_lack_one_and_goes_on_after_a_stop(spark, scratch_dir, monkeypatch):
    path, made = f"{scratch_dir}/h", f"{scratch_dir}/made"
    os.mkdir(made)
    low = dict(score=1, topic="Network", content_english="[EN: x]")
    same = [review("fine", (1, 1), **low), review("high", (2, 1), score=4)]
    old = [review("a", (2, 2), text="one", **low | {"content_english": "EN: x"}), review("a", (2, 3), text="two", **low | {"topic": None}),
           review("b", (3, 1), text=None, score=2)]
    write(spark, path, same + old)

    def model():
        """A made-up model that notes each call."""
        def answer(task, phase, no, prompt):
            open(f"{made}/{uuid.uuid4().hex}", "w").close()
            return "[EN: %s]" % prompt.split('"')[1] if task == "translate" else "Topic: Package"
        return answer

    run = lambda journal="j": store.run_enrichment_catch_up(spark, path, f"{scratch_dir}/ledger", f"{scratch_dir}/{journal}", model)
    rewrite = sinks.rewrite_months

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "rewrite_months", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.setattr(sinks, "rewrite_months", rewrite)
    untouched = {f for f in files(path) if "2024-01" in f}
    got = sorted(map(tuple, run().collect()), key=repr)
    want = [review("a", (2, 2), text="one", **low | {"content_english": "[EN: one]"}), review("a", (2, 3), text="two", **low | {"topic": "Package"}),
            review("b", (3, 1), text=None, score=2, topic="Package", content_english="[EN: empty]")]
    assert got == sorted(same + want, key=repr) and untouched <= files(path)
    assert len(os.listdir(made)) == 4 == sinks.read_ledger(spark, f"{scratch_dir}/ledger").count()
    before = files(path)
    run("later")
    assert len(os.listdir(made)) == 4 and files(path) == before
