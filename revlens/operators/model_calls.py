"""New model calls through a user-supplied backend, as rows of the call ledger.

A request is one task (``translate`` or ``topic``) about one text of a review.
:func:`due_requests` drops those that the ledger answers, and :func:`call_model`
walks the protocol for the others: first pass, then repair of a malformed
translation.  Every call is written to a journal before the next one is made, so
neither a task that runs again nor a later run pays for it twice.  The translation
and topic of a review are then derived from the ledger by
:func:`revlens.operators.enrichment.enrichment_outcomes`.

A backend is a picklable factory returning a callable
``(task, phase, call_no, prompt) -> reply`` that raises on failure.  A reply is a
:class:`Reply`, or its text alone.  The backend is opened once per partition; the
number of partitions bounds the calls made at the same time.  Leave speculative
execution off for it: two copies of a task would both call.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import is_valid_translation
from revlens.functions.columns import VALID_TRANSLATION
from revlens.schema import EMPTY_TOKEN, TOPICS, TRANSLATION_FALLBACK
from revlens.sources.journal import CallJournal

# Prompt templates; the review text is inserted at %s.
TRANSLATE_PROMPT = ("You translate app-store feedback. Source language: Indonesian. Target language: English.\n"
                    'Feedback: "%s"\n'
                    "Output one line, [EN: translation]. If the feedback has no meaning to carry over, output "
                    "[EN: Cannot be translated].")
TOPIC_PROMPT = ("What is the main complaint of this streaming-app user?\n"
                'Feedback: "%s"\n'
                "Labels: Advertisement; Watching Experience; Package; Technical; Network; Others.\n"
                "Output one line with a single label, [Topic: assigned topic].")

_VALID = re.compile(VALID_TRANSLATION.replace(r"\z", r"\Z"))


def prompt_build(text, template: str):
    """Column with the prompt for each review text (missing text as 'empty')."""
    col = F.col(text) if isinstance(text, str) else text
    return F.format_string(template, F.coalesce(col, F.lit(EMPTY_TOKEN)))


def unusable(topics=TOPICS) -> dict:
    """For each task the condition under which a stored row lacks a usable answer."""
    english, topic = F.col("content_english"), F.col("topic")
    return {"translate": english.isNull() | (english == TRANSLATION_FALLBACK) | ~is_valid_translation(english),
            "topic": topic.isNull() | ~topic.isin(*topics)}


def enrichment_prompts(history: DataFrame, max_score: int = 3, topics=TOPICS) -> DataFrame:
    """The prompts of low-rated stored reviews whose translation or topic must be asked for again.

    One row per review and task (``translate`` or ``topic``): a translation is
    due if a row of the review lacks a usable one, a topic if it has no known one.
    """
    due = unusable(topics)
    templates = {"translate": TRANSLATE_PROMPT, "topic": TOPIC_PROMPT}
    tasks = F.array(*[F.struct(F.lit(task).alias("task"), F.col(f"{task}_due").alias("due"),
                               prompt_build(f"{task}_text", templates[task]).alias("prompt")) for task in due])
    return (history.where(F.col("score") <= max_score).groupBy("review_id")
            .agg(*[F.max(cond).alias(f"{task}_due") for task, cond in due.items()],
                 *[F.min(F.when(cond, F.col("content_original"))).alias(f"{task}_text") for task, cond in due.items()])
            .select("review_id", F.inline(tasks)).where("due").drop("due"))


def text_digest(text: str = "text"):
    """Column that tells texts of requests apart in the ledger."""
    return F.sha2(F.coalesce(F.col(text), F.lit(EMPTY_TOKEN)), 256)


def enrichment_requests(rows: DataFrame, max_score: int = 3, due: dict | None = None) -> DataFrame:
    """The tasks of each low-rated stored-shape row: ``review_id``, ``task``, ``text`` and ``text_digest``.

    ``due`` limits each task to rows that meet a condition, as :func:`unusable` does.
    """
    tasks = F.array(*[F.when(due[t] if due else F.lit(True), t) for t in ("translate", "topic")])
    return (rows.where(F.col("score") <= max_score)
            .select("review_id", F.explode(F.array_compact(tasks)).alias("task"),
                    F.coalesce("content_original", F.lit(EMPTY_TOKEN)).alias("text"))
            .withColumn("text_digest", text_digest()).dropDuplicates(["review_id", "task", "text_digest"]))


def due_requests(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requests for which the ledger has no call.

    A ledger row without a digest counts for any text of its review.
    """
    asked = ledger.select(F.col("review_id").alias("_rid"), F.col("task").alias("_task"), F.col("text_digest").alias("_digest"))
    same = ((F.col("review_id") == F.col("_rid")) & (F.col("task") == F.col("_task"))
            & (F.col("_digest").isNull() | (F.col("_digest") == F.col("text_digest"))))
    return requests.join(asked, same, "left_anti")


class Reply(NamedTuple):
    """A model's answer and the tokens it was charged for; None lets them be estimated from the texts."""

    text: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


def estimated_tokens(text: str | None) -> int:
    """About one token for four bytes."""
    return -(-len((text or "").encode("utf-8", "replace")) // 4)


def _walk(attempt: Callable[[str, int], dict], task: str, max_errors: int, max_repair: int) -> Iterator[dict]:
    """The calls that one request takes."""
    for no in range(1, max_errors + 1):
        made = attempt("first", no)
        yield made
        if made["outcome"] == "ok":
            break
    valid = lambda call: call["reply"] is not None and _VALID.match(call["reply"])
    if task != "translate" or made["outcome"] != "ok" or valid(made):
        return
    errors = 0
    for no in range(1, max_repair + 1):
        made = attempt("repair", no)
        yield made
        errors += made["outcome"] == "error"
        if errors == max_errors or made["outcome"] == "ok" and valid(made):
            return


_CALLS = ("review_id string, task string, phase string, call_no int, requested_at timestamp_ntz, outcome string, "
          "reply string, error string, prompt_tokens int, completion_tokens int, text_digest string")


def call_model(requests: DataFrame, backend: Callable[[], Callable], journal: str, partitions: int | None = None,
               max_errors: int = 5, max_repair: int = 25) -> DataFrame:
    """The calls that ``requests`` (see :func:`enrichment_requests`) take, in the ledger's shape but for ``call_id``.

    ``journal`` is a shared folder, the same one for all runs: calls found there are
    returned as they were recorded, without calling the backend.
    """
    templates = {"translate": TRANSLATE_PROMPT, "topic": TOPIC_PROMPT}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, calls = backend(), CallJournal(journal)
        kinds = {"string": pa.string(), "int": pa.int32(), "timestamp_ntz": pa.timestamp("us")}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _CALLS.split(", "))])

        def answered(review_id: str, task: str, text: str, digest: str) -> Iterator[dict]:
            known, prompt = calls.request(review_id, task, digest), templates[task] % text

            def attempt(phase: str, no: int) -> dict:
                name = f"{phase}-{no:03d}"
                if known.get(name) is None:
                    made = {"requested_at": dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(), "outcome": "ok",
                            "reply": None, "error": None, "prompt_tokens": estimated_tokens(prompt), "completion_tokens": None}
                    try:
                        reply = call(task, phase, no, prompt)
                        reply = reply if isinstance(reply, Reply) else Reply(reply)
                        made["reply"] = reply.text
                        made["completion_tokens"] = (estimated_tokens(reply.text) if reply.completion_tokens is None
                                                     else reply.completion_tokens)
                        if reply.prompt_tokens is not None:
                            made["prompt_tokens"] = reply.prompt_tokens
                    except Exception as exc:  # every failure is recorded as an error call
                        made |= {"outcome": "error", "error": type(exc).__name__}
                    known.put(name, made)
                made = known.get(name)
                return made | {"requested_at": dt.datetime.fromisoformat(made["requested_at"]), "review_id": review_id,
                               "task": task, "phase": phase, "call_no": no, "text_digest": digest}

            return _walk(attempt, task, max_errors, max_repair)

        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(answered(**request)), schema)

    source = requests.select("review_id", "task", "text", F.col("text_digest").alias("digest"))
    return (source.repartition(partitions, "review_id") if partitions else source).mapInArrow(run, _CALLS)
