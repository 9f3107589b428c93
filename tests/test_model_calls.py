"""New calls through a deterministic stub backend, then replayed from the ledger."""

import datetime as dt
import hashlib
import os
import uuid

import pytest
from pyspark.sql import functions as F

from revlens.operators import enrichment as E
from revlens.operators import model_calls as M
from revlens.plans.enrich import run_live_enrichment
from revlens.schema import MODEL_CALLS, STORED_CALLS


class StubBackend:
    """A made-up model: its reply depends only on the request, so tests are exact.

    For translation, ``m`` is the text length modulo 10: 0 always fails,
    1 is malformed first and well formed on repair, 2 stays malformed, 3 fails
    twice then answers, 4 is malformed and its repairs fail, others answer.
    Topics follow the first word of the text.
    """

    TOPICS = {"iklan": "[Topic: Advertisement]", "paket": "Topic: Package.",
              "campur": "[Topic: Network, Package]", "entah": "[Topic: Login]"}

    def __init__(self):
        self.seen = {}

    def __call__(self, task, phase, call_no, prompt):
        text = prompt.split('"')[1]
        if task == "topic":
            word = text.split(" ")[0]
            if word not in self.TOPICS:
                raise RuntimeError("no topic")
            return self.TOPICS[word]
        m = len(text) % 10
        body = text.replace("[", "").replace("]", "")
        if m == 0 or (m == 4 and phase == "repair"):
            raise TimeoutError("stub")
        if m == 3 and phase == "first" and call_no <= 2:
            raise TimeoutError("stub")
        if m in (1, 2, 4) and phase == "first":
            return "EN: " + body
        if m == 2:
            return "EN: " + body
        return f"[EN: {body}]"


# Invented review texts chosen for their lengths modulo 10.
TEXTS = {"a0": "iklan xxxx", "a1": "paket xxxxx", "a2": "campur xxxxx", "a3": "entah xxxxxxx",
         "a4": "iklan xxxxxxxx", "a5": "lain xxxxxxxxxx"}


def requests(spark, texts):
    rows = spark.createDataFrame([(i, t, 2) for i, t in texts.items()], "review_id string, content_original string, score int")
    return M.enrichment_requests(rows)


def test_stub_backend_protocol(spark, scratch_dir):
    ledger = (M.call_model(requests(spark, TEXTS), StubBackend, f"{scratch_dir}/journal", partitions=2)
              .withColumn("call_id", F.monotonically_increasing_id()).persist())
    out = {r["review_id"]: (r["content_english"], r["translate_status"], r["translate_calls"], r["topic"])
           for r in E.enrichment_outcomes(ledger).collect()}
    assert out["a0"] == ("[EN: Cannot be translated]", "fallback", 5, "Advertisement")
    assert out["a1"] == ("[EN: paket xxxxx]", "repaired", 2, "Package")
    assert out["a2"] == ("EN: campur xxxxx", "invalid", 26, "Package")
    assert out["a3"] == ("[EN: entah xxxxxxx]", "ok", 3, "[Topic: Login]")
    assert out["a4"] == ("[EN: Cannot be translated]", "fallback", 6, "Advertisement")
    assert out["a5"] == ("[EN: lain xxxxxxxxxx]", "ok", 1, "Others")
    assert ledger.where(F.col("review_id") == "a5").where("task = 'topic'").count() == 5


def test_requests_with_calls_are_not_due(spark):
    ledger = spark.createDataFrame([(1, "x", "translate", "first", 1, None, "ok", "[EN: t]", None, 1, 1, None),
                                    (2, "y", "topic", "first", 1, None, "ok", "t", None, 1, 1, hashlib.sha256(b"old text").hexdigest()),
                                    (3, "z", "topic", "first", 1, None, "ok", "t", None, 1, 1, hashlib.sha256(b"t").hexdigest())],
                                   STORED_CALLS)
    due = M.due_requests(requests(spark, {"x": "t", "y": "t", "z": "t"}), ledger)
    assert sorted((r.review_id, r.task) for r in due.collect()) == [("x", "topic"), ("y", "topic"), ("y", "translate"), ("z", "translate")]


class CountingBackend:
    """A made-up model that notes each call in a folder and, if told so, ends its process after some calls."""

    def __init__(self, folder, dies_after=None, fails=False):
        self.folder, self.dies_after, self.fails = folder, dies_after, fails

    def __call__(self):
        def call(task, phase, no, prompt):
            if self.dies_after is not None and len(os.listdir(self.folder)) >= self.dies_after:
                os._exit(1)
            open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
            if self.fails:
                raise TimeoutError("made up")
            text = prompt.split('"')[1]
            return M.Reply(f"[EN: {text}]", 7, 3) if task == "translate" else "[Topic: Network]"
        return call


FEED_ROWS = "reviewId string, content string, score int, fetched_at timestamp"


def deliveries(spark, n=10):
    """Made-up low-rated reviews with a later fetch each, and some that need no call."""
    rows = [(f"r{i}", f"text {i}", 1, dt.datetime(2024, 7, 1)) for i in range(n)]
    rows += [(i, "edited", 5, dt.datetime(2024, 7, 2)) for i, *_ in rows]
    rows += [("known", "t", 1, dt.datetime(2024, 7, 1)), ("good", "t", 4, dt.datetime(2024, 7, 1)), ("good", "t", 1, dt.datetime(2024, 7, 2)),
             ("unrated", "t", None, dt.datetime(2024, 7, 1))]
    return spark.createDataFrame(rows, FEED_ROWS)


def test_a_killed_run_goes_on_without_repeating_a_call(spark, scratch_dir):
    made = f"{scratch_dir}/made"
    os.mkdir(made)
    known = spark.createDataFrame([("known",)], "review_id string")
    run = lambda backend: run_live_enrichment(spark, deliveries(spark), known, f"{scratch_dir}/ledger", f"{scratch_dir}/journal", backend,
                                              partitions=1)
    with pytest.raises(Exception):
        run(CountingBackend(made, dies_after=10))
    assert len(os.listdir(made)) == 10 and not os.path.exists(f"{scratch_dir}/ledger")
    rows = run(CountingBackend(made)).collect()
    assert len(os.listdir(made)) == 20 == len(rows) == len({r.call_id for r in rows})
    assert {(r.review_id, r.task, r.phase, r.call_no, r.outcome, r.error) for r in rows} == {
        (f"r{i}", task, "first", 1, "ok", None) for i in range(10) for task in ("translate", "topic")}
    assert {r.reply for r in rows if r.review_id == "r3"} == {"[EN: text 3]", "[Topic: Network]"}
    assert {(r.prompt_tokens, r.completion_tokens) for r in rows if r.task == "translate"} == {(7, 3)}
    assert all(r.requested_at and r.prompt_tokens and r.completion_tokens for r in rows)
    assert run(CountingBackend(made)).count() == 0 and len(os.listdir(made)) == 20


def test_a_failing_backend_is_asked_five_times(spark, scratch_dir):
    made, none = f"{scratch_dir}/made", spark.createDataFrame([], "review_id string")
    os.mkdir(made)
    spark.createDataFrame([(41, "r0", "topic", "first", 1, None, "ok", "t", None, 1, 1)], MODEL_CALLS).write.parquet(f"{scratch_dir}/ledger")
    rows = run_live_enrichment(spark, deliveries(spark, 1).where("reviewId = 'r0'"), none, f"{scratch_dir}/ledger", f"{scratch_dir}/journal",
                               CountingBackend(made, fails=True)).collect()
    assert sorted((r.task, r.phase, r.call_no, r.outcome, r.reply, r.error) for r in rows) == [
        ("translate", "first", n, "error", None, "TimeoutError") for n in range(1, 6)]
    assert min(r.call_id for r in rows) > 41 and len(os.listdir(made)) == 5


def test_prompt_build(spark):
    df = spark.createDataFrame([("abc",), (None,)], "t string")
    got = [r[0] for r in df.select(M.prompt_build("t", 'say "%s"')).collect()]
    assert got == ['say "abc"', 'say "empty"']
