"""The stream over landed JSON files: any order of arrival, restarts, and the model's answers."""

import json

import pytest

from revlens.operators.model_calls import TRANSLATE_PROMPT
from revlens.schema import MODEL_CALLS
from revlens.sources import sinks
from revlens.streaming.landed import start_landed_ingest


def made_up_model():
    """Answers with the length of the prompt, so that answers about different texts differ."""
    return lambda task, phase, no, prompt: f"[EN: {len(prompt)}]" if task == "translate" else "[Topic: Package]"


def delivery(day, **reviews):
    """A file's lines: invented reviews as (text, score, day of review), fetched on a day of July 2024."""
    return [json.dumps({"reviewId": i, "content": text, "score": score, "thumbsUpCount": 0, "at": f"2024-{at} 10:00:00", "app_id": "a",
                        "lang": "id", "country": "id", "fetched_at": f"2024-07-{day:02} 02:00:00"}) for i, (text, score, at) in reviews.items()]


FILES = {
    "first": delivery(1, a=("short", 2, "06-30"), b=("fine", 5, "06-20"), known=("t", 1, "06-01")),
    "second": delivery(2, a=("a longer text", 1, "07-01"), b=("now bad", 1, "07-01"), c=("new", 3, "07-02"), asked=("t", 1, "07-02")),
    "third": [*delivery(3, c=("newer", 5, "07-03"), d=(None, 1, "05-01")), '{"reviewId": "cut o', ""],
}


@pytest.mark.parametrize("order", [("first", "second", "third"), ("third", "second", "first"), ("second", "third", "first")])
def test_every_order_of_arrival_gives_the_same_rows(spark, scratch_dir, order):
    calls = [(n, "asked", task, "first", 1, None, "ok", reply, None, 1, 1) for n, (task, reply) in enumerate(
        [("translate", "[EN: recorded]"), ("topic", "Topic: Network.")])]
    spark.createDataFrame(calls, MODEL_CALLS).write.parquet(f"{scratch_dir}/ledger")
    known = spark.createDataFrame([("known",)], "review_id string")
    for name in order:
        spark.createDataFrame([(line,) for line in FILES[name]], "line string").coalesce(1).write.text(f"{scratch_dir}/in/{name}")
        start_landed_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/h", known, f"{scratch_dir}/ledger", f"{scratch_dir}/journal",
                            made_up_model, f"{scratch_dir}/bad", f"{scratch_dir}/marker", f"{scratch_dir}/checkpoint").awaitTermination()
    rows = sinks.read_store(spark, f"{scratch_dir}/h").orderBy("review_id").collect()
    answer = lambda text: made_up_model()("translate", "first", 1, TRANSLATE_PROMPT % text)
    assert [(r.review_id, r.content_original, r.score, r.content_english, r.topic, str(r.review_month)[:7]) for r in rows] == [
        ("a", "short", 2, answer("short"), "Package", "2024-06"), ("asked", "t", 1, "[EN: recorded]", "Network", "2024-07"),
        ("b", "fine", 5, None, None, "2024-06"), ("c", "new", 3, answer("new"), "Package", "2024-07"),
        ("d", None, 1, answer("empty"), "Package", "2024-05")]
    assert [r.line for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ['{"reviewId": "cut o']
    assert str(sinks.read_freshness(spark, f"{scratch_dir}/marker").first().refreshed_at) == "2024-07-03 09:00:00"
