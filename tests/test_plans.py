"""Physical plans: pruning, pushdown, per-group limits and no Python in the hot path."""

import datetime as dt

from revlens.operators import selection as SEL
from revlens.plans import jobs
from revlens.schema import BACKFILL, FEED, HISTORY, HISTORY_COLUMNS, MODEL_CALLS
from revlens.sources.tables import read_history


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_prunes_month_partitions(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/history"
    jobs.review_scan(spark, sf001).select(*HISTORY_COLUMNS).write.partitionBy("review_month").parquet(path)
    df = SEL.review_range_scan(read_history(spark, path), "2024-01-01", "2024-01-31")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(review_month" in plan
    assert "PushedFilters" in plan and "reviewed_at" in plan
    months = {r["review_month"] for r in df.select("review_month").distinct().collect()}
    assert months <= {dt.date(2024, 1, 1), dt.date(2024, 2, 1)}


def test_projection_reaches_scan(spark, sf001):
    plan = _plan(jobs.average_rating(spark, sf001))
    assert "ReadSchema: struct<score:int,app_id:string>" in plan


def test_top_n_uses_group_limit(spark, sf001):
    plan = jobs.topic_top_n(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_in_query_plans(spark, sf001):
    for name in ("rating_growth", "translation_repair", "classify_topics", "newest_first",
                 "delivery_overlap_stats", "topic_trend", "enrichment_join"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_small_batch_does_not_shuffle_the_stored_history(spark, sf001):
    for name in ("new_review_filter_by_id", "lost_review_audit"):
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        # The batch's ids are broadcast to the scan of the history once their size is known.
        assert "BroadcastHashJoin" in final and "LeftSemi" in final, name


def _sorts_per_stage(plan):
    """How many sorts each stage of a printed plan holds, by the line of the exchange that ends it."""
    above, counts = [], {}
    for i, line in enumerate(plan.splitlines()):
        depth = len(line) - len(line.lstrip(" :+-*("))
        above = [(d, k) for d, k in above if d < depth]
        if "Exchange " in line:
            above.append((depth, i))
        elif " Sort [" in line:
            stage = above[-1][1] if above else None
            counts[stage] = counts.get(stage, 0) + 1
    return counts


def _write_table(spark, folder, name, schema, *rows):
    rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_large_batch_is_enriched_in_stages_of_few_sorts(spark, scratch_dir):
    # Reviews and model replies made up for the test: "a" is new, "b" and "c" are stored.
    day = dt.datetime(2024, 5, 2)
    call = {"review_id": "a", "phase": "first", "call_no": 1, "requested_at": day, "outcome": "ok"}
    _write_table(spark, scratch_dir, "review_feed", FEED, *({"reviewId": i, "score": 2, "fetched_at": day} for i in "abc"))
    _write_table(spark, scratch_dir, "review_history", HISTORY, {"review_id": "b"})
    _write_table(spark, scratch_dir, "review_backfill", BACKFILL, {"reviewId": "c"})
    _write_table(spark, scratch_dir, "model_calls", MODEL_CALLS, call | {"task": "translate", "reply": "[EN: slow]"},
                 call | {"task": "topic", "reply": "[Topic: Network]"})
    # Without broadcasts the joins sort, as they do for a large batch; each sort holds memory until its task ends.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.enrichment_join(spark, scratch_dir)
        assert [tuple(r) for r in df.collect()] == [("a", 2, day, "[EN: slow]", "Network")]
        counts = _sorts_per_stage(_plan(df).split("== Initial Plan ==")[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert counts and max(counts.values()) <= 4, counts
