"""A payment back office on Spark: ingestion, bank master, daily close, reports and audits."""

__version__ = "0.1.0"
