"""The daily job on files as they land: a stream of JSON lines into the enriched history.

Each micro-batch sets broken lines aside, stores new reviews with the model's
translation and topic, and then moves the freshness marker.  Every step may run
again after a failure without storing a row, or paying for a call, twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import scorecards as SC
from revlens.operators.landing import is_blank, parse_feed_lines
from revlens.schema import FEED_COLUMNS
from revlens.session import new_work_dir
from revlens.sources import sinks
from revlens.plans.store import store_first_deliveries


def _lines(reader, path: str) -> DataFrame:
    return (reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def set_bad_lines_aside(lines: DataFrame, quarantine_path: str, batch: int = 0) -> DataFrame:
    """The feed rows of good lines; bad lines go unchanged to the quarantine table.

    ``batch`` numbers the deliveries: writing a batch again replaces its lines.
    """
    parsed = sinks.stage(parse_feed_lines(lines.where(~is_blank())), new_work_dir(lines.sparkSession, "landed_lines"))
    sinks.write_version(parsed.where("status = 'bad'").select("file", "line"), quarantine_path, batch)
    return parsed.where("status = 'good'").select(*FEED_COLUMNS)


def land_feed(spark: SparkSession, landing_path: str, quarantine_path: str, batch: int = 0) -> DataFrame:
    """The feed rows of all JSON-lines files below a folder; see :func:`set_bad_lines_aside`."""
    return set_bad_lines_aside(_lines(spark.read, landing_path), quarantine_path, batch)


def start_landed_ingest(spark: SparkSession, landing_path: str, history_path: str, known_ids: DataFrame,
                        ledger_path: str, journal: str, backend: Callable[[], Callable], quarantine_path: str,
                        freshness_path: str, checkpoint_path: str, partitions: int | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the files below ``landing_path``; returns the StreamingQuery.

    Files may land in any order: the history ends up the same.  Rows without an id,
    a review time or a fetch time are left out, and so are reviews in ``known_ids``
    (``review_id``).  For the journal and the backend see
    :mod:`revlens.operators.model_calls`.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = set_bad_lines_aside(batch, quarantine_path, batch_id).dropna(subset=["reviewId", "at", "fetched_at"])
        store_first_deliveries(session, rows, history_path, known_ids, ledger_path, journal, backend, partitions)
        sinks.upsert_freshness(SC.refresh_marker(rows), freshness_path)

    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = _lines(reader, landing_path).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
