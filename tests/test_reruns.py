"""Jobs that run again, late or on a new store leave the right state behind."""

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import feed as FD
from revlens.plans import daily
from revlens.sources import sinks
from revlens.sources.tables import Tables


def markers(spark, day):
    at = dt.datetime(2024, 5, day)
    return spark.createDataFrame([(at, f"label {day}", "app")], "refreshed_at timestamp_ntz, label string, dataset string")


def test_an_older_day_does_not_move_the_marker_back(spark, scratch_dir):
    for day in (1, 3, 2):
        sinks.upsert_freshness(markers(spark, day), f"{scratch_dir}/marker")
    assert [r.label for r in sinks.read_freshness(spark, f"{scratch_dir}/marker").collect()] == ["label 3"]


def test_a_replayed_version_is_stored_once(spark, scratch_dir):
    state = spark.range(3)
    for version in (1, 2, 2):
        sinks.write_version(state, f"{scratch_dir}/state", version)
    assert sinks.read_latest_version(spark, f"{scratch_dir}/state", state.schema).count() == 3
    assert sinks.read_latest_version(spark, f"{scratch_dir}/state", state.schema, below=2).count() == 3


def test_an_older_delivery_keeps_the_newer_text(spark, sf001):
    t = Tables(spark, sf001)
    feed = t.feed().where("app_id = 'com.example.tontonplus'").cache()
    middle = F.lit(dt.datetime(2023, 6, 1))
    start = FD.history_current_state(t.history())
    late = FD.merge_latest(FD.merge_latest(start, feed.where(F.col("fetched_at") >= middle)),
                           feed.where(F.col("fetched_at") < middle))
    assert late.exceptAll(FD.merge_latest(start, feed)).count() == 0


def test_first_run_on_a_new_store_and_the_same_day_again(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    run = lambda: daily.run_daily_ingest(spark, t.feed(), f"{scratch_dir}/history", t.backfill(), t.model_calls(),
                                         f"{scratch_dir}/marker", scratch_dir, "2024-05-01").count()
    first = run()
    assert first > 0 and run() == 0
    assert sinks.read_store(spark, f"{scratch_dir}/history").count() == first
