"""Distributed file listing on the executors.

Spark's built-in file sources keep the full listing on the driver, never revisit a path and ignore
names starting with ``_`` or ``.``. This module builds the listing as a DataFrame without opening any files.
"""

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, when

from quayside.functions.paths import matches_glob, may_contain_matches
from quayside.operators.unpacking import resolve_filesystem
from quayside.options import MATCH_ALL_GLOB

# Directories down to this depth are distributed across tasks. Those at the deepest level are then listed recursively.
SHALLOW_LISTING_LEVELS = 2

_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_micros long"
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
    }
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(
    spark: SparkSession, base_dir: str, glob: str = MATCH_ALL_GLOB
) -> DataFrame:
    """List the files matching ``glob`` under the fully qualified ``base_dir``.

    Returns each file's relative ``path``, ``size_bytes`` and ``modified_at``.
    """
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder", "0L AS size_bytes", "0L AS modified_micros"
    )
    is_match = matches_glob("path", glob)
    for depth in range(1, SHALLOW_LISTING_LEVELS + 1):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, base_dir, False), _SCHEMA
        )
        path_filter = when(
            col("is_folder"), may_contain_matches("path", depth, glob)
        ).otherwise(is_match)
        entries_df = entries_df.filter(path_filter).repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    files_df = entries_df.mapInArrow(
        partial(_expand_folders, base_dir, True), _SCHEMA
    ).filter(is_match)
    return files_df.select(
        "path", "size_bytes", timestamp_micros("modified_micros").alias("modified_at")
    )


def _expand_folders(
    location: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through unchanged and replace each directory row with its contents."""
    filesystem, root = resolve_filesystem(location)
    file_types = (FileType.File,) if recursive else (FileType.File, FileType.Directory)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_ARROW_SCHEMA)
        for path in batch["path"].filter(batch["is_folder"]).to_pylist():
            selector = FileSelector(
                f"{root}/{path}".rstrip("/"), allow_not_found=True, recursive=recursive
            )
            entries = [
                (
                    entry.path[len(root) + 1 :],
                    not entry.is_file,
                    entry.size,
                    (entry.mtime_ns or 0) // 1000,
                )
                for entry in filesystem.get_file_info(selector)
                if entry.type in file_types
            ]
            if entries:
                yield pa.record_batch(
                    list(zip(*entries, strict=True)), schema=_ARROW_SCHEMA
                )
