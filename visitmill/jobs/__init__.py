"""Batch jobs that apply operators and write reports, files or tables."""
