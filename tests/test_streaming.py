"""The ingest and intake streams: split-independence, restart and replay."""

from pyspark.sql import functions as F

from revlens.plans import jobs
from revlens.schema import HISTORY_COLUMNS
from revlens.sources import sinks
from revlens.sources.tables import Tables
from revlens.streaming import ingest, intake


def _land(feed, landing, bounds):
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = feed.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(landing)


def _bounds(feed, k):
    import datetime as dt
    lo, hi = feed.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    step = (hi - lo) / k
    return [lo + step * i for i in range(k)] + [hi + dt.timedelta(seconds=1)]


def _run(spark, t, landing, out, ckpt):
    q = ingest.start_incremental_ingest(spark, landing, out, ckpt, t.model_calls(),
                                        extra_known=jobs.known_ids(t), max_files_per_trigger=1)
    q.awaitTermination()


def test_ingest_restart_and_replay(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    feed = t.feed()
    b = _bounds(feed, 4)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(feed, landing, b[:3])
    _run(spark, t, landing, out, ckpt)
    _land(feed, landing, b[2:])
    _run(spark, t, landing, out, ckpt)
    stored = sinks.read_store(spark, out)
    n = stored.count()
    assert n == stored.select("review_id").distinct().count()
    # One batch for everything gives the same rows.
    one = f"{scratch_dir}/one"
    _land(feed, f"{one}/landing", [b[0], b[-1]])
    _run(spark, t, f"{one}/landing", f"{one}/out", f"{one}/ckpt")
    single = sinks.read_store(spark, f"{one}/out").select(*HISTORY_COLUMNS)
    assert single.exceptAll(stored.select(*HISTORY_COLUMNS)).count() == 0 and single.count() == n
    # Landing the first deliveries again adds nothing.
    _land(feed, landing, b[:2])
    _run(spark, t, landing, out, ckpt)
    assert sinks.read_store(spark, out).count() == n


def test_intake_counts_each_review_once(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    feed = t.feed()
    b = _bounds(feed, 3)
    landing = f"{scratch_dir}/landing"
    _land(feed, landing, b)
    intake.start_first_seen_log(spark, landing, f"{scratch_dir}/log", f"{scratch_dir}/c1",
                                max_files_per_trigger=1).awaitTermination()
    _land(feed, landing, b[:2])
    intake.start_first_seen_log(spark, landing, f"{scratch_dir}/log", f"{scratch_dir}/c1").awaitTermination()
    intake.start_aggregate(spark, f"{scratch_dir}/log", f"{scratch_dir}/res", f"{scratch_dir}/c2",
                           intake.sentiment_counts).awaitTermination()
    res = sinks.read_latest_version(spark, f"{scratch_dir}/res", intake.SENTIMENT_COUNTS)
    total = res.agg(F.sum("reviews")).first()[0]
    assert total == feed.select("reviewId").distinct().count()
    want = intake.sentiment_counts(intake.first_fetch_rows(feed))
    assert res.exceptAll(want).count() == 0 and want.exceptAll(res).count() == 0


def test_ingest_reads_json_deliveries(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    feed = t.feed().where(F.col("fetched_at") >= F.lit("2024-06-01").cast("timestamp_ntz"))
    feed.coalesce(1).write.json(f"{scratch_dir}/landing")
    q = ingest.start_incremental_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out",
                                        f"{scratch_dir}/ckpt", t.model_calls(),
                                        extra_known=jobs.known_ids(t), fmt="json")
    q.awaitTermination()
    got = sinks.read_store(spark, f"{scratch_dir}/out")
    want = (feed.join(jobs.known_ids(t).withColumnRenamed("review_id", "reviewId"), "reviewId", "left_anti")
            .select("reviewId").distinct().count())
    assert got.count() == want == got.select("review_id").distinct().count()
