"""Readers and writers for the review store, landed feeds and side tables."""
