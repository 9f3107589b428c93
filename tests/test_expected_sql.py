"""Every job with expected SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from revlens.plans import jobs
from revlens.plans.expected_sql import expected_sql, sql_job_names
from tests.compare import diff_results, duckdb_result

# Jobs whose row-level function has a different name than the report it feeds.
JOB_OF = {
    "history_dedupe": jobs.history_dedupe_rows,
    "refresh_marker": jobs.refresh_marker_rows,
    "feed_scan_validate": jobs.feed_valid_rows,
    "backfill_load": jobs.backfill_rows,
}
# Columns whose values are not unique among tied rows.
IGNORE = {"newest_first": ("rank",)}


@pytest.mark.parametrize("name", sql_job_names())
def test_matches_expected_sql(spark, sf001, name):
    job = JOB_OF.get(name) or getattr(jobs, name)
    got = job(spark, sf001).toPandas()
    want = duckdb_result(expected_sql(name), sf001)
    assert diff_results(got, want, IGNORE.get(name, ())) is None
