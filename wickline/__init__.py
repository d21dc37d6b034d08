"""Market-bar analytics on Apache Spark: ingest, technical features, labels, models and evaluation."""

__version__ = "0.1.0"
