"""Readers and writers for line-delimited files, reports, stored tables, topics and databases."""
