"""Helpers for reading Parquet tables in full or as a stream of size-limited micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.options import DEFAULT_BATCH_BYTES
from quayside.storage.files import StorePath

# By default, Spark's file stream source ignores files over a week older than the newest file it has seen.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Parsing this much compressed input takes about as long as scheduling a stage.
MIN_TASK_BYTES = 128 * 2**10


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Large and very small scans are returned unchanged."""
    size_bytes = int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and num_partitions >= 2 * df.rdd.getNumPartitions()
        else df
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` in size-limited micro-batches.

    If ``max_batch_bytes`` is None, each micro-batch includes all new files.
    """
    if StorePath(spark, path).is_file():
        # The file stream source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    rate_limit_options = (
        {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    )
    return (
        spark.readStream.schema(schema)
        .options(**WATCH_OPTIONS, **rate_limit_options)
        .parquet(path)
    )
