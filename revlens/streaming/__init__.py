"""Structured Streaming jobs over landed review deliveries."""
