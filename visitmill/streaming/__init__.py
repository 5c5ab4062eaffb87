"""Structured Streaming jobs: the feed, live counts, the serving table and live views."""
