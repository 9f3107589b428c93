-- One row per (reviewId, fetched_at) of the landed feed.
SELECT DISTINCT ON (reviewId, fetched_at) * FROM review_feed
