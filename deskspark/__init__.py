"""Support-desk analytics on Spark: ingestion, quality checks, metrics, triage models, retrieval and alerts."""

__version__ = "0.1.0"
