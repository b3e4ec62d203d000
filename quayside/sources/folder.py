"""File source that reads from a landing folder."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, xxhash64

from quayside.operators.csv_records import scan_splits
from quayside.operators.unpacking import NO_COMPRESSION, infer_codec, split_files
from quayside.options import IngestOptions
from quayside.sinks.quarantine import quarantine_corrupt_files, quarantine_table
from quayside.sources.base import FileSource
from quayside.sources.listing import list_files
from quayside.storage.files import StorePath
from quayside.storage.scratch import Cache

log = logging.getLogger(__name__)

BLOCK_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 2**18


class LandingFolder(FileSource):
    """Reads a landing folder recursively. A file's poll time is the ``clock`` value of the poll that admits it.

    Uploads are discovered by listing only, so unmatched or already claimed files are never opened. Uncompressed
    files are read in parallel blocks and compressed files are streamed, both in bounded-size chunks.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: IngestOptions,
        clock: Callable[[], Column] = current_timestamp,
        block_bytes: int = BLOCK_BYTES,
    ):
        super().__init__(spark, options)
        folder, self.glob = options.folder_and_glob
        self.folder = StorePath(spark, folder).qualified()
        self._clock = clock
        self._block_bytes = block_bytes

    def backlog(self) -> DataFrame:
        """List the current matching files, excluding empty files and those unchanged since being quarantined."""
        files_df = list_files(self.spark, self.folder, self.glob).filter(
            "size_bytes > 0"
        )
        files_df = files_df.withColumnRenamed("modified_at", "uploaded_at")
        if self.options.skip_hidden:
            is_hidden = col("path").rlike("(^|/)[_.]")
            log.info(
                "leaving out %d hidden files under %s",
                files_df.filter(is_hidden).count(),
                self.folder,
            )
            files_df = files_df.filter(~is_hidden)
        if self.spark.catalog.tableExists(self.options.quarantine_name):
            quarantined_df = quarantine_table(
                self.spark, self.options.quarantine_name
            ).read()
            files_df = files_df.join(
                quarantined_df, ["path", "size_bytes", "uploaded_at"], "left_anti"
            )
        return files_df.withColumns(
            {
                "upload_id": xxhash64("path"),
                "poll_ts": self._clock(),
                "codec": infer_codec("path"),
            }
        )

    def sessions_span_polls(self) -> bool:
        # After a restart or a slow batch, the next poll runs immediately.
        return True

    def candidates(self, uploads_df: DataFrame, batch: str, cache: Cache) -> DataFrame:
        is_uncompressed = col("codec") == NO_COMPRESSION
        if not (num_tasks := self._tasks_for(uploads_df.filter(~is_uncompressed))):
            return uploads_df
        compressed_df = uploads_df.filter(~is_uncompressed).repartition(
            num_tasks, "path"
        )
        valid_df = quarantine_corrupt_files(
            compressed_df, self.options.quarantine_name, batch, cache, self.folder
        )
        return uploads_df.filter(is_uncompressed).unionByName(valid_df)

    def records(
        self,
        uploads_df: DataFrame,
        admitted_df: DataFrame,
        num_admitted: int,
        cache: Cache,
    ) -> DataFrame:
        # The last block has no end offset, and a compressed file is read as a single block.
        max_offset = f"IF(codec = '{NO_COMPRESSION}', size_bytes - 1, 0)"
        next_offset = f"block_start + {self._block_bytes}"
        blocks_df = (
            admitted_df.withColumn("codec", infer_codec("path"))
            .withColumn(
                "block_start",
                expr(f"explode(sequence(0L, {max_offset}, {self._block_bytes}L))"),
            )
            .withColumn(
                "block_end",
                expr(f"IF({next_offset} <= {max_offset}, {next_offset}, NULL)"),
            )
            .repartition(self._tasks_for(admitted_df), "path", "block_start")
        )
        return scan_splits(split_files(blocks_df, self.folder), self.options.delimiter)

    def _tasks_for(self, files_df: DataFrame) -> int:
        """Estimate the task count from file sizes, since Spark cannot infer the workload from small metadata rows."""
        total_cost_bytes = (
            files_df.select(F.sum(col("size_bytes") + OPEN_COST_BYTES)).first()[0] or 0
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        return max(
            math.ceil(total_cost_bytes / TASK_BYTES),
            min(parallelism, math.ceil(total_cost_bytes / self._block_bytes)),
        )
