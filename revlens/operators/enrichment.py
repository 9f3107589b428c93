"""Model-backed enrichment, computed from the ledger of model calls.

Every request made to the language model is recorded in a ledger (one row
per call: review, task, phase, call number, outcome, reply, tokens).  The
translation and topic of a review are a pure function of that ledger, so
they are computed here with one shuffle by ``review_id`` and JVM-side array
functions; nothing is called twice and a rerun recomputes the same values.

Protocol replayed for each review:

* translation, first pass: calls 1 to 5, the first successful reply wins
  whatever its format; five failures give the fixed fallback;
* translation, repair: only for a malformed first reply; repair calls are
  walked from 1 until a well-formed reply, the fifth failure or call 25;
* topic: calls 1 to 5 as for the first pass; the reply is normalised to the
  first known topic it names.

A call missing from the ledger counts as a failure.  When a call number was
requested more than once, the latest request (ties: larger call id) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import is_valid_translation, normalize_topic
from revlens.functions.columns import VALID_TRANSLATION
from revlens.schema import TOPIC_FALLBACK, TOPICS, TRANSLATION_FALLBACK

MAX_ERRORS = 5
MAX_REPAIR_CALLS = 25
# Quoted price of the model, in US dollars per 1,000 tokens.
PRICE_PER_1K_TOKENS = 0.002

_CALL_KEYS = ["review_id", "task", "phase", "call_no"]


def effective_calls(calls: DataFrame) -> DataFrame:
    """One row per (review, task, phase, call number): its latest request.

    Also keeps the earliest request time of the group so the review's first
    contact with the model survives de-duplication.
    """
    latest = F.max_by(F.struct("outcome", "reply"), F.struct("requested_at", "call_id"))
    return (calls.groupBy(*_CALL_KEYS)
            .agg(latest.alias("c"), F.min("requested_at").alias("first_requested_at"))
            .select(*_CALL_KEYS, "c.outcome", "c.reply", "first_requested_at"))


def enrichment_outcomes(calls: DataFrame, max_errors: int = MAX_ERRORS,
                        max_repair_calls: int = MAX_REPAIR_CALLS, topics=TOPICS) -> DataFrame:
    """Translation and topic outcome of every review in the call ledger.

    Columns: review_id, first_reply, first_attempts, first_status,
    content_english, translate_status, translate_calls, raw_reply, topic,
    topic_attempts, topic_status, first_requested_at.
    """
    # Unlike repartition, rebalance also starts a stage after a join by review_id, whose sorts hold memory.
    eff = effective_calls(calls.hint("rebalance", "review_id"))
    task, phase, no = F.col("task"), F.col("phase"), F.col("call_no")
    ok = F.col("outcome") == "ok"
    first = (task == "translate") & (phase == "first") & no.between(1, max_errors)
    repair = (task == "translate") & (phase == "repair") & no.between(1, max_repair_calls)
    topic = (task == "topic") & (phase == "first") & no.between(1, max_errors)
    call = F.struct(no.alias("no"), F.col("reply").alias("reply"))

    per_review = eff.groupBy("review_id").agg(
        F.min(F.when(first & ok, call)).alias("first_ok"),
        F.min(F.when(topic & ok, call)).alias("topic_ok"),
        F.array_sort(F.collect_list(F.when(repair & ok, call))).alias("repair_ok"),
        F.min("first_requested_at").alias("first_requested_at"),
    )

    first_ok = F.col("first_ok")
    first_reply = F.when(first_ok.isNull(), F.lit(TRANSLATION_FALLBACK)).otherwise(first_ok["reply"])
    needs_repair = first_ok.isNotNull() & ~F.coalesce(is_valid_translation(first_ok["reply"]), F.lit(False))
    repair_ok = F.col("repair_ok")
    valid_nos = F.transform(F.filter(repair_ok, lambda c: F.coalesce(c["reply"].rlike(VALID_TRANSLATION),
                                                                     F.lit(False))),
                            lambda c: c["no"])
    ok_nos = F.transform(repair_ok, lambda c: c["no"])
    failed_nos = F.filter(F.sequence(F.lit(1), F.lit(max_repair_calls)),
                          lambda k: ~F.array_contains(ok_nos, k))
    first_valid = F.try_element_at(valid_nos, F.lit(1))
    last_error = F.try_element_at(failed_nos, F.lit(max_errors))
    stop = F.least(first_valid, last_error, F.lit(max_repair_calls))

    staged = per_review.select(
        "review_id", "first_ok", "topic_ok", "repair_ok", "first_requested_at",
        first_reply.alias("first_reply"),
        F.coalesce(first_ok["no"], F.lit(max_errors)).alias("first_attempts"),
        F.when(first_ok.isNull(), F.lit("fallback")).otherwise(F.lit("ok")).alias("first_status"),
        needs_repair.alias("needs_repair"),
        first_valid.alias("first_valid"),
        stop.alias("stop"),
    )
    repaired = F.col("first_valid").isNotNull() & (F.col("first_valid") == F.col("stop"))
    last_ok = F.try_element_at(F.filter(F.col("repair_ok"), lambda c: c["no"] <= F.col("stop")), F.lit(-1))
    valid_reply = F.try_element_at(F.filter(F.col("repair_ok"), lambda c: c["no"] == F.col("first_valid")),
                                   F.lit(1))

    content_english = (F.when(~F.col("needs_repair"), F.col("first_reply"))
                       .when(repaired, valid_reply["reply"])
                       .when(last_ok.isNotNull(), last_ok["reply"])
                       .otherwise(F.lit(TRANSLATION_FALLBACK)))
    status = (F.when(F.col("first_status") == "fallback", F.lit("fallback"))
              .when(~F.col("needs_repair"), F.lit("ok"))
              .when(repaired, F.lit("repaired"))
              .when(last_ok.isNotNull(), F.lit("invalid"))
              .otherwise(F.lit("fallback")))
    calls_made = F.col("first_attempts") + F.when(F.col("needs_repair"), F.col("stop")).otherwise(F.lit(0))

    topic_ok = F.col("topic_ok")
    raw_reply = F.when(topic_ok.isNull(), F.lit(TOPIC_FALLBACK)).otherwise(topic_ok["reply"])
    return staged.select(
        "review_id", "first_reply", "first_attempts", "first_status",
        content_english.alias("content_english"),
        status.alias("translate_status"),
        calls_made.cast("int").alias("translate_calls"),
        raw_reply.alias("raw_reply"),
        normalize_topic(raw_reply, topics).alias("topic"),
        F.coalesce(topic_ok["no"], F.lit(max_errors)).alias("topic_attempts"),
        F.when(topic_ok.isNull(), F.lit("fallback")).otherwise(F.lit("ok")).alias("topic_status"),
        "first_requested_at",
    )


def translate_reviews(outcomes: DataFrame) -> DataFrame:
    """First translation pass per review: reply, attempts and status."""
    return outcomes.select("review_id", "first_reply", F.col("first_attempts").cast("int").alias("attempts"),
                           F.col("first_status").alias("status"))


def translation_repair(outcomes: DataFrame) -> DataFrame:
    """Final translation per review after repair, with status and calls made."""
    return outcomes.select("review_id", "content_english", F.col("translate_status").alias("status"),
                           F.col("translate_calls").alias("calls"))


def classify_topics(outcomes: DataFrame) -> DataFrame:
    """Topic per review from its first successful topic reply."""
    return outcomes.select("review_id", "raw_reply", "topic",
                           F.col("topic_attempts").cast("int").alias("attempts"),
                           F.col("topic_status").alias("status"))


def attach_enrichment(rows: DataFrame, outcomes: DataFrame, id_col: str = "review_id",
                      max_score: int = 3, missing: str = "null") -> DataFrame:
    """Add ``content_english`` and ``topic`` to review rows.

    Only rows with ``score <= max_score`` are enriched.  A low-rated review
    absent from the ledger gets nulls (``missing="null"``) or the fixed
    fallbacks (``missing="fallback"``), as a run whose every call failed
    would store.  The ledger side holds one row per review, so the join
    never multiplies rows.  It is computed in stages of its own, so that no
    task holds its sorts together with those of ``rows``.
    """
    right = outcomes.select(F.col("review_id").alias("_rid"), F.col("content_english").alias("_en"),
                            F.col("topic").alias("_topic")).hint("rebalance", "_rid")
    low = F.col("score").isNotNull() & (F.col("score") <= max_score)
    en, tp = F.col("_en"), F.col("_topic")
    if missing == "fallback":
        absent = F.col("_rid").isNull()
        en = F.when(absent, F.lit(TRANSLATION_FALLBACK)).otherwise(en)
        tp = F.when(absent, normalize_topic(F.lit(TOPIC_FALLBACK))).otherwise(tp)
    joined = rows.join(right, F.col(id_col) == F.col("_rid"), "left")
    return (joined.withColumn("content_english", F.when(low, en))
            .withColumn("topic", F.when(low, tp))
            .drop("_rid", "_en", "_topic"))


def enrichment_status_summary(outcomes: DataFrame) -> DataFrame:
    """Reviews and calls per day, task and outcome status."""
    per_task = F.array(
        F.struct(F.lit("translate").alias("task"), F.col("translate_status").alias("status"),
                 F.col("translate_calls").cast("bigint").alias("calls")),
        F.struct(F.lit("topic").alias("task"), F.col("topic_status").alias("status"),
                 F.col("topic_attempts").cast("bigint").alias("calls")),
    )
    return (outcomes.select(F.to_date("first_requested_at").alias("day"), "review_id",
                            F.explode(per_task).alias("t"))
            .groupBy("day", F.col("t.task").alias("task"), F.col("t.status").alias("status"))
            .agg(F.count_distinct("review_id").alias("reviews"), F.sum("t.calls").alias("calls")))


def model_call_cost(calls: DataFrame, price_per_1k: float = PRICE_PER_1K_TOKENS) -> DataFrame:
    """Calls, errors, tokens and cost per day and task; every request counts."""
    completion = F.coalesce(F.col("completion_tokens"), F.lit(0))
    return (calls.groupBy(F.to_date("requested_at").alias("day"), "task")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("outcome") == "error").alias("errors"),
                 F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
                 F.sum(completion).cast("bigint").alias("completion_tokens"))
            .withColumn("cost_usd", (F.col("prompt_tokens") + F.col("completion_tokens")) / 1000.0 * price_per_1k))


# Problems of stored enrichment, in the order they are reported.
BACKLOG_REASONS = ("missing_translation", "fallback_translation", "invalid_translation",
                   "missing_topic", "unknown_topic")


def enrichment_backlog(history: DataFrame, max_score: int = 3, topics=TOPICS) -> DataFrame:
    """Low-rated stored reviews whose translation or topic is missing or unusable."""
    en, tp = F.col("content_english"), F.col("topic")
    checks = [en.isNull(), en == F.lit(TRANSLATION_FALLBACK), ~is_valid_translation(en),
              tp.isNull(), ~tp.isin(*topics)]
    first_problem = None
    for i, cond in enumerate(checks):
        first_problem = (F.when(cond, F.lit(i)) if first_problem is None
                         else first_problem.when(cond, F.lit(i)))
    reasons = F.array(*[F.lit(r) for r in BACKLOG_REASONS])
    return (history.where(F.col("score") <= max_score)
            .groupBy("review_id")
            .agg(F.min(first_problem).alias("p"), F.min("app_id").alias("app_id"))
            .where(F.col("p").isNotNull())
            .select("review_id", "app_id", F.element_at(reasons, F.col("p") + 1).alias("reason")))
