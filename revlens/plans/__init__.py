"""End-to-end jobs: daily ingest, backfill, reports and table maintenance."""
