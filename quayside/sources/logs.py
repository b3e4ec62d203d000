"""File sources backed by an append-only Parquet log. Poll times are derived from upload times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, lit, octet_length

from quayside.functions.clock import next_poll_time
from quayside.functions.lines import strip_bom
from quayside.functions.paths import matches_glob
from quayside.operators.admission import get_polled_uploads
from quayside.operators.csv_records import (
    parse_headers,
    parse_lines,
    scan_files,
    scan_splits,
)
from quayside.operators.skew import broadcast_if_small, join_lookup_by_size
from quayside.operators.unpacking import infer_codec, split_files
from quayside.sinks.quarantine import quarantine_corrupt_files
from quayside.sources.base import FileSource
from quayside.sources.parquet import read_parquet_stream, repartition_scan
from quayside.storage.files import StorePath
from quayside.storage.scratch import Cache


class UploadLog(FileSource):
    """A log with one row per upload, including the file's binary content."""

    schema = "upload_id bigint, path string, uploaded_at timestamp, content binary"

    def stream(self, limit_batch_size: bool = True) -> DataFrame:
        """Return the uploads as a streaming DataFrame."""
        max_bytes = self.options.max_batch_bytes if limit_batch_size else None
        return self._arrivals(
            read_parquet_stream(
                self.spark, self.options.input_path, self.schema, max_bytes
            )
        )

    def fits_one_batch(self) -> bool:
        log_path = StorePath(self.spark, self.options.input_path)
        return (
            log_path.exists() and log_path.size_bytes() <= self.options.max_batch_bytes
        )

    def backlog(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return self._arrivals(reader.parquet(self.options.input_path))

    def records(
        self,
        uploads_df: DataFrame,
        admitted_df: DataFrame,
        num_admitted: int,
        cache: Cache,
    ) -> DataFrame:
        return scan_files(
            self._contents(uploads_df, admitted_df, num_admitted),
            self.options.delimiter,
        )

    def _contents(
        self, uploads_df: DataFrame, admitted_df: DataFrame, num_admitted: int
    ) -> DataFrame:
        """Join admitted files to their content, broadcasting the file list if small to avoid shuffling the content."""
        lookup_df = broadcast_if_small(
            admitted_df.select("upload_id", "source", "poll_ts"), num_admitted
        )
        return repartition_scan(uploads_df.select("upload_id", "content")).join(
            lookup_df, "upload_id"
        )

    def _arrivals(self, log_df: DataFrame) -> DataFrame:
        return get_polled_uploads(
            log_df.filter(matches_glob("path", self.options.path_glob)),
            self.options.poll_seconds,
        )


class CompressedUploadLog(UploadLog):
    """An upload log with compressed content. The codec is inferred from each file's extension."""

    def candidates(self, uploads_df: DataFrame, batch: str, cache: Cache) -> DataFrame:
        files_df = repartition_scan(uploads_df).withColumn("codec", infer_codec("path"))
        return quarantine_corrupt_files(
            files_df, self.options.quarantine_name, batch, cache
        )

    def records(
        self,
        uploads_df: DataFrame,
        admitted_df: DataFrame,
        num_admitted: int,
        cache: Cache,
    ) -> DataFrame:
        files_df = self._contents(uploads_df, admitted_df, num_admitted).withColumn(
            "codec", infer_codec("source")
        )
        return scan_splits(split_files(files_df), self.options.delimiter)


class LineLog(UploadLog):
    """An unordered log with one row per line, for files too large for one executor. Line 1 represents its file."""

    schema = "file_id bigint, line_no bigint, path string, uploaded_at timestamp, line string"

    def candidates(self, uploads_df: DataFrame, batch: str, cache: Cache) -> DataFrame:
        # Admission and parsing both need the first lines, so cache them to avoid a second scan.
        return cache(self._first_lines(uploads_df)).withColumn(
            "size_bytes", lit(None).cast("long")
        )

    def records(
        self,
        uploads_df: DataFrame,
        admitted_df: DataFrame,
        num_admitted: int,
        cache: Cache,
    ) -> DataFrame:
        """Join each line to its file's header and parse it, without shuffling a whole file into one partition."""
        header = strip_bom(any_value("line")).alias("header")
        headers_df = (
            self._first_lines(uploads_df)
            .groupBy("upload_id")
            .agg(header)
            .join(admitted_df, "upload_id")
        )
        headers_df = cache(
            parse_headers(headers_df, self.options.delimiter).drop(
                "header", "path", "size_bytes"
            )
        )
        lines_df = repartition_scan(
            uploads_df.filter("line_no > 1").select("upload_id", "line_no", "line")
        )
        joined_df = join_lookup_by_size(
            lines_df, headers_df, ["upload_id"], spread_by="line_no"
        ).filter("poll_ts IS NOT NULL")
        return parse_lines(joined_df, self.options.delimiter)

    def _first_lines(self, uploads_df: DataFrame) -> DataFrame:
        return uploads_df.filter(
            (col("line_no") == 1) & matches_glob("path", self.options.path_glob)
        )

    def _arrivals(self, log_df: DataFrame) -> DataFrame:
        poll_ts = next_poll_time("uploaded_at", self.options.poll_seconds)
        log_df = log_df.withColumns(
            {"log_part": col("_metadata.file_path"), "size_bytes": octet_length("line")}
        )
        return log_df.withColumnRenamed("file_id", "upload_id").withColumn(
            "poll_ts", poll_ts
        )
