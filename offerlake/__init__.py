"""Spark pipelines that turn fetched job postings into a curated history, reports and models."""

__version__ = "0.1.0"
