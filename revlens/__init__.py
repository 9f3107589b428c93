"""revlens: app-store review analytics on Spark.

Incremental ingest of overlapping review deliveries into a month-partitioned
history, enrichment of low-rated reviews from a ledger of language-model
replies, and gap-filled rating, sentiment and topic reporting.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
relational operators, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
