"""Jobs that write: appends, rewrites, merges and the freshness table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from revlens.plans import daily, jobs
from revlens.plans.store import run_history_dedupe
from revlens.schema import HISTORY_COLUMNS
from revlens.sources import sinks
from revlens.sources.tables import Tables


def _store(t: Tables, path: str) -> None:
    t.history().select(*HISTORY_COLUMNS).repartition("review_month").write.partitionBy(
        "review_month").parquet(path)


def _data_files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet") and "_rewrites" not in d)


def test_daily_run_appends_once_and_refreshes_marker(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    store, marks = f"{scratch_dir}/history", f"{scratch_dir}/freshness"
    _store(t, store)
    before = sinks.read_store(spark, store).count()
    new = daily.run_daily_ingest(spark, t.feed(), store, t.backfill(), t.model_calls(), marks,
                                 f"{scratch_dir}/run1", "2024-05-01")
    n = new.count()
    assert n > 0
    assert sinks.read_store(spark, store).count() == before + n
    low = new.where("score <= 3")
    assert low.where("content_english IS NULL OR topic IS NULL").count() == 0
    assert new.where("score > 3 AND (content_english IS NOT NULL OR topic IS NOT NULL)").count() == 0
    files = _data_files(store)
    again = daily.run_daily_ingest(spark, t.feed(), store, t.backfill(), t.model_calls(), marks,
                                   f"{scratch_dir}/run2", "2024-05-01")
    assert again.count() == 0
    assert _data_files(store) == files
    assert sinks.read_freshness(spark, marks).count() > 0


def test_empty_append_writes_nothing(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    empty = t.history().where(F.lit(False))
    staged = sinks.stage(empty, f"{scratch_dir}/staged")
    assert sinks.append_reviews(staged, f"{scratch_dir}/history") == 0
    assert not os.path.exists(f"{scratch_dir}/history")


def test_review_append_adds_exactly_new_reviews(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    store = f"{scratch_dir}/history"
    _store(t, store)
    new_rows = daily.unseen_first_rows(jobs.batch_rows(t), jobs.known_ids(t))
    n = new_rows.count()
    out = daily.run_review_append(spark, new_rows, store, scratch_dir)
    assert out.count() == t.history().count() + n
    assert daily.run_review_append(spark, new_rows.limit(0), store, scratch_dir).count() == out.count()
    assert out.select("review_id").distinct().count() == t.history().select("review_id").distinct().count() + n


def test_history_dedupe_is_idempotent(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    store = f"{scratch_dir}/history"
    _store(t, store)
    first = run_history_dedupe(spark, store)
    assert first.count() == first.select("review_id").distinct().count()
    assert first.count() == t.history().select("review_id").distinct().count()
    files = _data_files(store)
    second = run_history_dedupe(spark, store)
    assert second.count() == first.count() and _data_files(store) == files


def test_merge_is_stable_under_rerun(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    state = f"{scratch_dir}/state"
    one = daily.run_merge_latest(spark, t.history(), t.feed(), state, 1)
    two = daily.run_merge_latest(spark, t.history(), t.feed(), state, 2)
    assert one.count() == one.select("review_id").distinct().count()
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_freshness_upsert_replaces_rows(spark, scratch_dir):
    path = f"{scratch_dir}/fresh"
    mk = lambda ts: spark.createDataFrame([("app", ts)], "app_id string, fetched_at timestamp_ntz")
    from revlens.operators.scorecards import refresh_marker
    sinks.upsert_freshness(refresh_marker(mk(dt.datetime(2024, 1, 1))), path)
    sinks.upsert_freshness(refresh_marker(mk(dt.datetime(2024, 1, 2))), path)
    rows = sinks.read_freshness(spark, path).collect()
    assert len(rows) == 1 and rows[0]["refreshed_at"] == dt.datetime(2024, 1, 2, 7)


def test_quarantine_keeps_every_row(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    valid = daily.run_feed_validation(spark, t.feed(), f"{scratch_dir}/q")
    bad = spark.read.parquet(f"{scratch_dir}/q")
    assert valid.count() + bad.count() == t.feed().count()


def test_matching_by_id_keeps_new_reviews_with_known_names_once(spark, sf001):
    t = Tables(spark, sf001)
    by_id = daily.daily_ingest(t.feed(), t.history(), t.backfill(), t.model_calls(), match="id").cache()
    by_name = daily.daily_ingest(t.feed(), t.history(), t.backfill(), t.model_calls())
    known = daily.known_pairs(t.history(), t.backfill())
    assert by_id.count() == by_id.select("review_id").distinct().count() > 0
    assert by_id.join(known, "review_id").count() == 0
    assert by_name.join(known, "review_id", "left_anti").join(by_id, "review_id", "left_anti").count() == 0


def test_appends_write_few_files_per_month(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    sinks.append_reviews(t.history().repartition(16), f"{scratch_dir}/h")
    assert len(_data_files(f"{scratch_dir}/h")) == t.history().select("review_month").distinct().count()
