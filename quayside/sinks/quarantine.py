"""Quarantine for corrupt files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.unpacking import with_file_stats
from quayside.sinks.tables import Table, ensure_table
from quayside.storage.scratch import Cache

QUARANTINE_SCHEMA = (
    StructType()
    .add("upload_id", "long")
    .add("path", "string")
    .add("uploaded_at", "timestamp")
    .add("size_bytes", "long")
    .add("codec", "string")
)


def quarantine_table(spark: SparkSession, name: str) -> Table:
    """Return the table that tracks corrupt files, creating it if it does not exist."""
    return ensure_table(spark, name, QUARANTINE_SCHEMA)


def quarantine_corrupt_files(
    files_df: DataFrame,
    table_name: str,
    batch: str,
    cache: Cache,
    base_dir: str | None = None,
) -> DataFrame:
    """Read each file in full, record corrupt ones in the quarantine table, and return the rest without content."""
    file_stats_df = cache(
        with_file_stats(files_df, base_dir).drop("raw_md5", "line_count")
    )
    quarantine_table(files_df.sparkSession, table_name).append(
        file_stats_df.filter("raw_bytes IS NULL"), batch
    )
    return file_stats_df.filter("raw_bytes IS NOT NULL").drop("raw_bytes")
