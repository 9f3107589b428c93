"""The bucketed id table: it keeps up with the history, and large batches don't shuffle it."""

from revlens.operators.feed import new_review_filter_by_id
from revlens.sources import sinks
from revlens.sources.known_ids import KnownIds
from revlens.sources.tables import Tables


def test_a_large_batch_leaves_the_stored_ids_where_they_are(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    path = f"{scratch_dir}/history"
    half = t.history().where("hash(review_id) % 2 = 0")
    sinks.append_reviews(half, path)
    known = KnownIds(spark, f"{scratch_dir}/ids", buckets=8)
    assert known.follow(path).count() == half.count()
    sinks.append_reviews(t.history().where("hash(review_id) % 2 <> 0"), path)
    assert known.follow(path).count() == t.history().count() == known.follow(path).count()

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        new = new_review_filter_by_id(t.feed(), known.read())
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "hashpartitioning(review_id" not in plan
        got = {r.reviewId for r in new.select("reviewId").distinct().collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    stored = {r.review_id for r in t.history().select("review_id").collect()}
    assert got == {r.reviewId for r in t.feed().select("reviewId").distinct().collect()} - stored
