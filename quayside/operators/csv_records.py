"""Parse CSV lines into records using each file's own header.

Spark's CSV reader applies one header to all files by position, which would load values into the
wrong columns. Here lines are split on the delimiter, without quote handling or trimming, and paired
with the header of their source file.

A *record* has either ``names`` and ``vals`` or, if parsing failed, ``raw_line`` and ``failure_reason``.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, md5, min_by, split, struct, try_validate_utf8

from quayside.functions.lines import first_line, split_lines, normalize_line_endings
from quayside.functions.members import to_json_object
from quayside.options import DEFAULT_DELIMITER

# Drop trailing empty column names, unless the header itself is empty.
_HEADER_POSITIONS = """
    CASE WHEN header = '' THEN positions
    ELSE slice(positions, 1, array_max(transform(positions, (name, i) -> IF(name = '', 0, i + 1)))) END
"""
_LAST_POSITIONS = """
    CASE WHEN size(names) < width
    THEN transform(names, name -> width - int(array_position(reverse(positions), name))) END
"""
_LINE_FAILURE = """
    CASE WHEN width IS NULL OR fields IS NULL THEN 'invalid_utf8' WHEN size(fields) < width THEN 'short_row' END
"""
_LINE_VALUES = """
    CASE WHEN failure_reason IS NOT NULL THEN NULL
    WHEN last_positions IS NULL THEN slice(fields, 1, width)
    ELSE transform(last_positions, position -> fields[position]) END
"""


def parse_headers(files: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Parse the ``header`` once per file.

    Adds the distinct ``names``, the minimum field count ``width`` and, only for headers with duplicate names,
    ``last_positions``, the index of each name's last occurrence. All are null for an unreadable header.
    """
    return (
        files.withColumn(
            "positions", split(try_validate_utf8("header"), re.escape(delimiter))
        )
        .withColumn("positions", expr(_HEADER_POSITIONS))
        .selectExpr(
            "*", "array_distinct(positions) AS names", "array_size(positions) AS width"
        )
        .withColumn("last_positions", expr(_LAST_POSITIONS))
        .drop("positions")
    )


def parse_lines(lines: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Parse each ``line`` into a record, using the columns added by ``parse_headers``.

    ``fields`` keeps all of the line's values, including those beyond the header width.
    """
    return (
        lines.withColumn(
            "fields", split(try_validate_utf8("line"), re.escape(delimiter))
        )
        .withColumn("failure_reason", expr(_LINE_FAILURE))
        .withColumns(
            {
                "names": expr("IF(failure_reason IS NULL, names, NULL)"),
                "vals": expr(_LINE_VALUES),
                "raw_line": expr(
                    "IF(failure_reason IS NULL, NULL, make_valid_utf8(line))"
                ),
            }
        )
        .drop("line", "last_positions")
    )


def scan_files(files: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Parse each file's ``content`` into one record per data line, with its ``line_no``. Requires no shuffle."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    data_lines = "slice(pieces, 2, greatest(size(pieces) - IF(element_at(pieces, -1) = '', 2, 1), 0))"
    lines = (
        files.withColumns(
            {"header": first_line("content"), "text": normalize_line_endings("content")}
        )
        .transform(parse_headers, delimiter)
        .withColumn("pieces", split_lines("text"))
        .selectExpr(
            *passthrough_columns,
            "names",
            "width",
            "last_positions",
            f"posexplode({data_lines}) AS (line_no, line)",
        )
        .withColumn("line_no", expr("line_no + 2L"))
    )
    return parse_lines(lines, delimiter)


def scan_splits(splits: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Apply ``scan_files`` to the output of ``split_files``. ``line_no`` increases within a file but has gaps."""
    return (
        scan_files(splits, delimiter)
        .withColumn("line_no", expr("line_no + piece_start"))
        .drop("piece_start")
    )


def with_payload(records: DataFrame) -> DataFrame:
    """Add each record's JSON ``payload`` and its MD5 ``fingerprint``; both are null for a malformed line."""
    return records.withColumn("payload", to_json_object("names", "vals")).withColumn(
        "fingerprint", md5("payload")
    )


def key_by_content(records: DataFrame) -> DataFrame:
    """Key the records of admitted files by fingerprint, keeping only the columns that deduplication must shuffle.

    Malformed lines are keyed by position instead of content, so they are deduplicated only against
    redeliveries of the same line.
    """
    dedup_key = expr(
        "coalesce(fingerprint, concat_ws(':', line_no, upload_id, unix_micros(poll_ts))) AS fingerprint"
    )
    columns = [
        "poll_ts",
        "source",
        "upload_id",
        "names",
        "vals",
        "raw_line",
        "failure_reason",
    ]
    return with_payload(records).select(dedup_key, *columns)


def deduplicate_per_poll(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate records within each poll, keeping the one with the lowest ``source``. Requires one shuffle."""
    value_columns = [
        name for name in keyed_df.columns if name not in ("fingerprint", "poll_ts")
    ]
    first_record = min_by(struct(*value_columns), struct("source", "upload_id")).alias(
        "kept"
    )
    return (
        keyed_df.groupBy("fingerprint", "poll_ts")
        .agg(first_record)
        .select("fingerprint", "poll_ts", "kept.*")
    )
