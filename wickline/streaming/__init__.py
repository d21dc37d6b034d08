"""Structured Streaming jobs that read Parquet files from a landing directory.

Data can arrive arbitrarily late, so no watermark could bound in-memory state. The jobs persist
their state in tables instead, and each micro-batch reads only the part that it affects. They
reuse the batch operators, so streaming and backfill results match, and a high-volume symbol is
distributed across many tasks in both.
"""
