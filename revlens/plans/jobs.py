"""Runnable jobs over a table folder.

Each function takes a session and the folder holding the tables
(``review_feed``, ``review_history``, ``review_backfill``, ``model_calls``,
``topic_labels``, ``app_info``) and returns the job's result as a lazy
DataFrame, with the parameters a daily deployment uses by default.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import complaints as C
from revlens.operators import enrichment as E
from revlens.operators import feed as FD
from revlens.operators import legacy as L
from revlens.operators import scorecards as SC
from revlens.operators import selection as SEL
from revlens.operators import timeseries as TS
from revlens.schema import HISTORY_COLUMNS
from revlens.sources.tables import Tables

# First day of the batch that the ingest audits look at: deliveries from
# this day on are the ones not yet stored in the history.
BATCH_START = _dt.datetime(2024, 5, 1)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def batch_rows(tables: Tables, since=BATCH_START) -> DataFrame:
    """Feed rows fetched on or after ``since``."""
    return tables.feed().where(F.col("fetched_at") >= F.lit(since))


def stored_pairs(tables: Tables) -> DataFrame:
    """(review_id, user_name) of the stored history."""
    return tables.history().select("review_id", "user_name")


def known_ids(tables: Tables) -> DataFrame:
    """Review ids already stored, by the daily runs or by the legacy backfill."""
    return (tables.history().select("review_id")
            .unionByName(tables.backfill().select(F.col("reviewId").alias("review_id"))))


def unseen_batch(tables: Tables, since=BATCH_START) -> DataFrame:
    """Batch rows whose id is in neither the history nor the backfill."""
    return FD.new_review_filter_by_id(batch_rows(tables, since), known_ids(tables))


# --- scans and projections -------------------------------------------------

def review_scan(spark, root, lo=None, hi=None):
    """The whole stored history (optionally a reviewed_at range), declared schema."""
    return _t(spark, root).history(lo, hi).select(*HISTORY_COLUMNS)


def review_range_scan(spark, root, start="2024-01-01", end="2024-01-31", spill_days=1):
    """Stored reviews of a dashboard date range, including the day after it."""
    lo, hi = SEL.range_bounds(start, end, spill_days)
    return _t(spark, root).history(lo, hi)


def period_lookback(spark, root, today="2024-04-30"):
    """Default report ranges ending ``today`` for every period."""
    return SEL.period_lookback(_t(spark, root).history(), today)


def feed_locale_ingest(spark, root, app_id="com.example.tontonplus", lang="id", country="id"):
    """Review records of one app and locale from the landed feed."""
    return SEL.feed_locale(_t(spark, root).feed(), app_id, lang, country)


def low_score_filter(spark, root, max_score=3):
    return SEL.low_score_filter(_t(spark, root).history(), max_score)


def label_slice(spark, root, label="Network"):
    return SEL.label_slice(_t(spark, root).history(), label)


def sentiment_label(spark, root):
    return SEL.sentiment_label(_t(spark, root).history())


def translation_clean(spark, root):
    return SEL.translation_clean(_t(spark, root).history())


def language_projection(spark, root, language="english"):
    return SEL.language_projection(_t(spark, root).history(), language)


def invalid_translations(spark, root):
    return SEL.invalid_translations(_t(spark, root).history())


def topic_normalize(spark, root):
    return SEL.topic_normalize(_t(spark, root).history())


def installs_normalize(spark, root):
    return SEL.installs_normalize(_t(spark, root).app_info())


# --- legacy documents ------------------------------------------------------

def column_conform(spark, root):
    return L.column_conform(_t(spark, root).backfill())


def sentinel_encode(spark, root):
    h = _t(spark, root).history()
    return L.sentinel_encode(h.select(*HISTORY_COLUMNS[:-1]))


def sentinel_decode(spark, root):
    return L.sentinel_decode(_t(spark, root).backfill())


def history_union(spark, root):
    t = _t(spark, root)
    return L.history_union(t.history(), t.backfill())


def backfill_rows(spark, root):
    """Legacy documents in the typed history shape (what a backfill writes)."""
    return L.backfill_to_history(_t(spark, root).backfill()).drop("app_id")


# --- time series -----------------------------------------------------------

def rating_trend(spark, root):
    return TS.rating_trend(_t(spark, root).history())


def rating_growth(spark, root):
    return TS.rating_growth(TS.rating_trend(_t(spark, root).history()))


def sentiment_trend(spark, root):
    return TS.sentiment_trend(_t(spark, root).history())


def sentiment_growth(spark, root):
    return TS.sentiment_growth(TS.sentiment_trend(_t(spark, root).history()))


def sentiment_series_align(spark, root):
    return TS.sentiment_series_align(_t(spark, root).history())


def topic_trend(spark, root):
    return TS.topic_trend(_t(spark, root).history())


# --- scorecards and lists --------------------------------------------------

def average_rating(spark, root):
    return SC.average_rating(_t(spark, root).history())


def total_reviews(spark, root):
    return SC.total_reviews(_t(spark, root).history())


def sentiment_share(spark, root):
    return SC.sentiment_share(_t(spark, root).history())


def topic_share(spark, root):
    return SC.topic_share(_t(spark, root).history())


def topic_row_bounds(spark, root):
    return SC.topic_row_bounds(_t(spark, root).history())


def topic_top_n(spark, root, n=100):
    return SC.topic_top_n(_t(spark, root).history(), n)


def newest_first(spark, root):
    return SC.newest_first(_t(spark, root).history())


def monthly_app_summary(spark, root):
    return SC.monthly_app_summary(_t(spark, root).history())


def report_scorecard(spark, root, start="2024-01-01", end="2024-03-31"):
    t = _t(spark, root)
    lo, hi = SEL.range_bounds(start, end, 1)
    return SC.report_scorecard(t.history(lo, hi), SC.app_info_latest(t.app_info()))


def distinct_reviews(spark, root):
    return SC.distinct_reviews(_t(spark, root).history())


def duplicate_review_audit(spark, root):
    return SC.duplicate_review_audit(_t(spark, root).history())


def history_dedupe_rows(spark, root):
    """Each stored review once: its earliest stored version."""
    return SC.earliest_version(_t(spark, root).history())


def approx_reviewer_counts(spark, root):
    return SC.approx_reviewer_counts(_t(spark, root).feed())


def approx_review_length_quantiles(spark, root):
    return SC.approx_review_length_quantiles(_t(spark, root).history())


def app_info_ingest(spark, root):
    return SC.app_info_latest(_t(spark, root).app_info())


def app_info_transpose(spark, root):
    return SC.app_info_transpose(SC.app_info_latest(_t(spark, root).app_info()))


def refresh_marker_rows(spark, root):
    """Freshness rows per app from the landed feed."""
    return SC.refresh_marker(_t(spark, root).feed())


# --- deliveries ------------------------------------------------------------

def feed_delivery_dedupe(spark, root):
    return FD.feed_delivery_dedupe(_t(spark, root).feed())


def feed_valid_rows(spark, root):
    return FD.feed_validate(_t(spark, root).feed())[0]


def overlap_keys(spark, root):
    t = _t(spark, root)
    return FD.overlap_keys(batch_rows(t), stored_pairs(t))


def new_review_filter(spark, root):
    t = _t(spark, root)
    return FD.new_review_filter(batch_rows(t), stored_pairs(t))


def new_review_filter_by_id(spark, root):
    t = _t(spark, root)
    return FD.new_review_filter_by_id(batch_rows(t), known_ids(t))


def lost_review_audit(spark, root):
    t = _t(spark, root)
    return FD.lost_review_audit(batch_rows(t), stored_pairs(t))


def reply_effect(spark, root):
    """How ratings change after developer replies, per app."""
    return FD.reply_effect(_t(spark, root).feed())


def newest_reviews(spark, root, n=5000):
    return FD.newest_reviews(_t(spark, root).feed(), n)


def review_versions(spark, root):
    return FD.review_versions(_t(spark, root).feed())


def late_review_report(spark, root):
    return FD.late_review_report(_t(spark, root).feed())


def delivery_overlap_stats(spark, root):
    t = _t(spark, root)
    return FD.delivery_overlap_stats(t.feed(), known_ids(t))


def history_merge_latest(spark, root):
    """Current state of every review after applying all deliveries to the history."""
    t = _t(spark, root)
    return FD.merge_latest(FD.history_current_state(t.history()), t.feed())


# --- enrichment ------------------------------------------------------------

def _outcomes(spark, root):
    return E.enrichment_outcomes(_t(spark, root).model_calls())


def translate_reviews(spark, root):
    return E.translate_reviews(_outcomes(spark, root))


def translation_repair(spark, root):
    return E.translation_repair(_outcomes(spark, root))


def classify_topics(spark, root):
    return E.classify_topics(_outcomes(spark, root))


def enrichment_status_summary(spark, root):
    return E.enrichment_status_summary(_outcomes(spark, root))


def model_call_cost(spark, root):
    return E.model_call_cost(_t(spark, root).model_calls())


def enrichment_backlog(spark, root):
    return E.enrichment_backlog(_t(spark, root).history())


def enrichment_prompts(spark, root):
    """Model prompts of stored reviews whose translation or topic must be asked for again."""
    from revlens.operators.model_calls import enrichment_prompts as prompts
    return prompts(_t(spark, root).history())


def enrichment_join(spark, root):
    """New reviews of the batch with their translation and topic from the call ledger.

    The ledger is narrowed to the low-rated reviews of the whole batch, so that
    the new ones are searched for only once.
    """
    t = _t(spark, root)
    left = unseen_batch(t).select(F.col("reviewId").alias("review_id"), "score", "fetched_at")
    wanted = batch_rows(t).where("score <= 3").select(F.col("reviewId").alias("review_id")).distinct()
    return E.attach_enrichment(left, E.enrichment_outcomes(t.model_calls().join(wanted, "review_id", "left_semi")))


# --- complaints ------------------------------------------------------------

def complaint_spikes(spark, root):
    """Days with far more low-rated reviews than the month before, to notice outages."""
    return C.complaint_spikes(_t(spark, root).feed())


def release_impact(spark, root):
    """Ratings of each app release against the release before."""
    return C.release_impact(_t(spark, root).feed())


def complaint_phrases(spark, root, n=100):
    """The most common phrases of each app's complaints, by topic."""
    return C.complaint_phrases(_t(spark, root).history(), n)


# --- topic models ----------------------------------------------------------

def topic_classifier_train(spark, root):
    """Topic classifier trained on human labels, applied to low-rated stored reviews."""
    from revlens.operators import topic_models as TM
    t = _t(spark, root)
    return TM.topic_classifier(t.topic_labels(), t.history(), t.feed())


def topic_model_lda(spark, root):
    """LDA topics over low-rated review texts."""
    from revlens.operators import topic_models as TM
    return TM.lda_topics(_t(spark, root).history())


# --- the whole report ------------------------------------------------------

def review_report(spark, root, period="week", start="2024-01-01", end="2024-03-31"):
    """Every dashboard figure of one range and period, newest reviews included, in long form."""
    from revlens.plans.report import report_figures, review_report as build
    t = _t(spark, root)
    return report_figures(build(t.history(), t.app_info(), period, start, end))


# --- added reports ---------------------------------------------------------

def reply_latency_report(spark, root):
    """Developer reply rate and latency per app and review month."""
    return FD.reply_latency_report(_t(spark, root).feed())


def topic_label_agreement(spark, root):
    """Agreement of stored model topics with human labels, per label."""
    from revlens.operators import topic_models as TM
    t = _t(spark, root)
    return TM.topic_label_agreement(t.topic_labels(), t.history())
