"""Select which upload to process for each file name, so that each file is processed only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, octet_length, struct

from quayside.functions.clock import next_poll_time
from quayside.functions.paths import file_name, stem
from quayside.options import DEFAULT_POLL_SECONDS, FileIdentity


def get_polled_uploads(
    uploads: DataFrame, poll_seconds: int = DEFAULT_POLL_SECONDS
) -> DataFrame:
    """Return non-empty uploads with ``size_bytes`` and ``poll_ts`` added. Polling ignores empty files."""
    return uploads.withColumns(
        {
            "size_bytes": octet_length("content").cast("long"),
            "poll_ts": next_poll_time("uploaded_at", poll_seconds),
        }
    ).filter("size_bytes > 0")


def with_file_key(
    uploads: DataFrame, identity: FileIdentity = FileIdentity.STEM
) -> DataFrame:
    """Add the ``file_key`` used to claim each upload."""
    return uploads.withColumn(
        "file_key",
        col("path") if identity == FileIdentity.PATH else stem(file_name("path")),
    )


def first_upload(*passthrough_columns: str) -> Column:
    """Build an aggregate that selects the first upload a watcher detects, as ``struct(upload_id, path, poll_ts, ...)``.

    Uploads are ranked by earliest poll, then lowest path, then the latest version at the time of that poll.
    """
    sort_key = expr("struct(poll_ts, path, -unix_micros(uploaded_at), ~upload_id)")
    return min_by(
        struct("upload_id", "path", "poll_ts", *passthrough_columns), sort_key
    )


def first_upload_per_key(
    uploads: DataFrame,
    *passthrough_columns: str,
    identity: FileIdentity = FileIdentity.STEM
) -> DataFrame:
    """Return the first upload per ``file_key``. Partial aggregation reduces hot keys before the shuffle."""
    return (
        with_file_key(uploads, identity)
        .groupBy("file_key")
        .agg(first_upload(*passthrough_columns).alias("upload"))
        .select("file_key", "upload.*")
    )
