"""Web-visit analytics on Spark: report jobs, streaming counts, navigation analysis and models."""

__version__ = "0.1.0"
