"""Audit reports on uploaded files: load outcomes and data lost to the default ingestion rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    length,
    lit,
    md5,
    octet_length,
    replace,
    sha2,
    size,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.lines import data_line_count, first_line
from quayside.functions.paths import file_name, top_folder
from quayside.operators.admission import (
    first_upload_per_key,
    first_upload,
    get_polled_uploads,
    with_file_key,
)
from quayside.operators.barrier import computed_once
from quayside.operators.csv_records import (
    deduplicate_per_poll,
    key_by_content,
    parse_headers,
    scan_files,
    with_payload,
)
from quayside.operators.hot_keys import with_previous_row
from quayside.operators.json_records import append_source_field
from quayside.operators.routing import route_records
from quayside.operators.skew import (
    broadcast_if_small,
    join_skewed_lookup,
    with_group_aggregates,
)
from quayside.operators.unpacking import infer_codec, with_file_stats
from quayside.storage.scratch import materialize

# Delimiters that feeds mistakenly use instead of a comma, in order of preference.
OTHER_DELIMITERS = (";", "|", "\t")


def inspect_compressed_uploads(uploads: DataFrame) -> DataFrame:
    """Decompress each upload and report its size, checksum and line count, or flag it as corrupt."""
    files = uploads.select("upload_id", infer_codec("path").alias("codec"), "content")
    return with_file_stats(files).selectExpr(
        "upload_id",
        "codec",
        "raw_bytes IS NULL AS damaged",
        "raw_bytes",
        "raw_md5",
        "line_count",
    )


def build_load_report(uploads: DataFrame, target_schema: StructType) -> DataFrame:
    """Report each upload's status and line counts by outcome, assuming default job settings."""
    admitted = materialize(
        first_upload_per_key(get_polled_uploads(uploads)).select(
            "upload_id", file_name("path").alias("source"), "poll_ts"
        )
    )
    contents = uploads.select("upload_id", "content")
    records = scan_files(
        contents.join(broadcast_if_small(admitted, admitted.count()), "upload_id")
    )
    routed = route_records(
        append_source_field(deduplicate_per_poll(key_by_content(records))),
        target_schema,
    )
    outcome_counts = routed.groupBy("upload_id").agg(
        expr("count_if(failure_reason IS NULL) AS loaded"),
        expr("count_if(names IS NULL) AS unparsed"),
        expr("count_if(names IS NOT NULL AND failure_reason IS NOT NULL) AS rejected"),
    )
    files = uploads.select(
        "upload_id",
        file_name("path").alias("source"),
        octet_length("content").alias("size_bytes"),
        data_line_count("content").alias("data_lines"),
    )
    return (
        files.join(admitted.drop("source"), "upload_id", "left")
        .join(outcome_counts, "upload_id", "left")
        .fillna(0, ["loaded", "unparsed", "rejected"])
        .selectExpr(
            "upload_id",
            "source",
            "CASE WHEN size_bytes = 0 THEN 'empty' WHEN poll_ts IS NULL THEN 'skipped' ELSE 'admitted' END AS status",
            "data_lines",
            "loaded",
            "unparsed",
            "rejected",
            "IF(poll_ts IS NULL, 0, data_lines - loaded - unparsed - rejected) AS duplicates",
        )
    )


def detect_header_changes(uploads: DataFrame) -> DataFrame:
    """Return uploads whose header differs from the feed's previous upload, with the type of change."""
    first_lines = uploads.select(
        "upload_id",
        "uploaded_at",
        top_folder("path").alias("feed"),
        first_line("content").alias("header"),
    )
    headers = parse_headers(
        computed_once(first_lines, "header").filter("is_valid_utf8(header)")
    )
    headers = materialize(headers.select("upload_id", "uploaded_at", "feed", "names"))
    return (
        with_previous_row(
            headers, "feed", ["uploaded_at", "upload_id"], ["upload_id", "names"]
        )
        .filter("names != previous.names")
        .selectExpr(
            "*",
            "transform(names, name -> lower(name)) AS new",
            "transform(previous.names, name -> lower(name)) AS old",
        )
        .selectExpr(
            "upload_id",
            "feed",
            "previous.upload_id AS previous_id",
            "sort_array(array_except(new, old)) AS added",
            "sort_array(array_except(old, new)) AS removed",
            "new = old AS same_but_for_case",
        )
        .withColumn(
            "change_kind",
            when(size("added") + size("removed") > 0, "columns")
            .when(col("same_but_for_case"), "case")
            .otherwise("order"),
        )
        .drop("same_but_for_case")
    )


def detect_split_corruption(uploads: DataFrame) -> DataFrame:
    """Return files that are silently corrupted by splitting on every comma."""
    header = try_validate_utf8("header")
    counts = array(
        *[
            length(header) - length(replace(header, lit(sep)))
            for sep in OTHER_DELIMITERS
        ]
    )
    likely_delimiter = element_at(
        lit(list(OTHER_DELIMITERS)),
        array_position(counts, array_max(counts)).cast("int"),
    )
    delimiters = (
        computed_once(
            uploads.select("upload_id", first_line("content").alias("header")), "header"
        )
        .filter(~header.contains(",") & (array_max(counts) > 0))
        .select("upload_id", likely_delimiter.alias("likely_delimiter"))
    )
    lines = scan_files(uploads.select("upload_id", "content")).selectExpr(
        "upload_id",
        "failure_reason IS NULL AS is_parsed",
        "array_join(slice(fields, width + 1, size(fields)), '') != '' AS loses_value",
        """exists(fields, field -> (length(field) - length(replace(field, '"'))) % 2 = 1) AS tears_quote""",
    )
    return (
        lines.unionByName(delimiters, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            expr("count_if(is_parsed) AS parsed_lines"),
            expr("count_if(is_parsed AND loses_value) AS lost_value_lines"),
            expr("count_if(is_parsed AND tears_quote) AS torn_quote_lines"),
            F.max("likely_delimiter").alias("likely_delimiter"),
        )
        .filter(
            "lost_value_lines > 0 OR torn_quote_lines > 0 OR likely_delimiter IS NOT NULL"
        )
    )


def find_skipped_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload skipped for a duplicate file key, with the admitted upload and the lost record count."""
    files = materialize(
        with_file_key(get_polled_uploads(uploads))
        .withColumn("digest", sha2("content", 256))
        .drop("content", "size_bytes")
    )
    aggregates = [
        first_upload("digest").alias("admitted"),
        expr("min(digest) != max(digest) AS versions_differ"),
    ]
    key_collisions = materialize(
        with_group_aggregates(files, ["file_key"], *aggregates, spread_by="upload_id")
        .filter("upload_id != admitted.upload_id OR versions_differ")
        .select(
            "upload_id",
            "file_key",
            col("admitted.upload_id").alias("admitted_id"),
            when(col("path") == col("admitted.path"), "same_path")
            .when(file_name("path") == file_name("admitted.path"), "same_name")
            .otherwise("same_stem")
            .alias("cause"),
            expr("digest = admitted.digest AS same_bytes"),
        )
    )
    # Parsing is only needed for file keys whose uploads differ in content.
    to_compare = key_collisions.filter(
        "upload_id = admitted_id OR NOT same_bytes"
    ).select("upload_id", "admitted_id")
    lost_counts = _count_lost_records(
        uploads.select("upload_id", "content").join(to_compare, "upload_id")
    )
    return (
        key_collisions.filter("upload_id != admitted_id")
        .join(lost_counts, "upload_id", "left")
        .fillna(0, ["lost_records"])
    )


def _count_lost_records(files: DataFrame) -> DataFrame:
    payloads = with_payload(scan_files(files)).select(
        "fingerprint", "upload_id", "admitted_id"
    )
    payloads = materialize(
        computed_once(payloads, "fingerprint")
        .filter("fingerprint IS NOT NULL")
        .distinct()
    )
    admitted = payloads.filter("upload_id = admitted_id").selectExpr(
        "fingerprint", "admitted_id", "true AS is_kept"
    )
    return (
        join_skewed_lookup(
            payloads.filter("upload_id != admitted_id"),
            admitted,
            ["fingerprint", "admitted_id"],
            spread_by="upload_id",
        )
        .groupBy("upload_id")
        .agg(expr("count_if(is_kept IS NULL) AS lost_records"))
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return admitted files that are byte-for-byte duplicates, flagging those that deduplication misses."""
    checksums = struct(
        sha2("content", 256).alias("sha"), md5("content").alias("md5"), "size_bytes"
    )
    files = materialize(
        first_upload_per_key(
            get_polled_uploads(uploads).withColumn("checksums", checksums), "checksums"
        ).select(
            "upload_id", "poll_ts", file_name("path").alias("source"), "checksums.*"
        )
    )
    original = F.min(struct("poll_ts", "source", "upload_id")).alias("original")
    files_with_original = with_group_aggregates(
        files, ["sha"], original, spread_by="upload_id"
    )
    duplicates = materialize(
        files_with_original.filter("upload_id != original.upload_id")
    )
    min_source = F.min("source").alias("lowest_copy")
    return with_group_aggregates(
        duplicates, ["sha", "poll_ts"], min_source, spread_by="upload_id"
    ).selectExpr(
        "upload_id",
        "original.upload_id AS original_id",
        "md5 AS content_md5",
        "size_bytes",
        "unix_seconds(poll_ts) - unix_seconds(original.poll_ts) AS seconds_later",
        "poll_ts != original.poll_ts AND source = lowest_copy AS written_again",
    )
