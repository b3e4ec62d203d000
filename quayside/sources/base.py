"""The file source interface used by the ingestion job."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from quayside.options import IngestOptions
from quayside.storage.scratch import Cache


class FileSource(ABC):
    """A source of uploads: rows with ``upload_id``, ``path``, ``uploaded_at``, ``poll_ts`` and optional content."""

    def __init__(self, spark: SparkSession, options: IngestOptions):
        self.spark = spark
        self.options = options

    @abstractmethod
    def backlog(self) -> DataFrame:
        """Return all uploads received so far."""

    def sessions_span_polls(self) -> bool:
        """Return whether the time between two polls can be shorter than the session gap."""
        return self.options.gap_seconds > self.options.poll_seconds

    def candidates(self, uploads_df: DataFrame, batch: str, cache: Cache) -> DataFrame:
        """Return the rows used for file-level deduplication. Subclasses quarantine corrupt files here."""
        return uploads_df

    @abstractmethod
    def records(
        self,
        uploads_df: DataFrame,
        admitted_df: DataFrame,
        num_admitted: int,
        cache: Cache,
    ) -> DataFrame:
        """Return the records of the admitted uploads, each with its upload's columns from ``admitted_df``."""
