"""Incremental file ingestion on Spark: ingest each file once, parse by header, deduplicate, load or dead-letter."""

from quayside.options import IngestOptions
from quayside.streaming.ingest import IngestJob

__all__ = ["IngestJob", "IngestOptions"]
