"""Parse JSON payloads into records and tag each record with its source file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, expr, md5, when

from quayside.functions.members import (
    has_string_member,
    last_value_per_name,
    to_json_object,
    get_member_value,
    with_parsed_object,
)
from quayside.operators.barrier import computed_once

_VALUES_WITHOUT_SOURCE = "IF(array_contains(names, 'source'), filter(vals, (val, i) -> names[i] != 'source'), vals)"


def with_json_fields(rows: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``names`` and ``vals`` arrays, which are null if it is not a JSON object.

    A duplicate field name keeps its first position and its last value.
    """
    return _with_parsed_fields(rows, json_col).drop("parsed")


def with_json_string_field(rows: DataFrame, json_col: str, field: str) -> DataFrame:
    """Extract ``field`` from the JSON object in ``json_col`` as a column, which is null for non-string values."""
    return (
        _with_parsed_fields(rows, json_col)
        .withColumn(field, get_member_value("names", "vals", field))
        .withColumn(
            field,
            when(
                col(field).isNotNull() & has_string_member(json_col, field), col(field)
            ),
        )
        .drop("parsed", "names", "vals")
        .transform(computed_once, field)
    )


def parse_payloads(envelopes: DataFrame) -> DataFrame:
    """Parse each ``payload`` into a record, flagging anything but a single JSON object as ``invalid_json``."""
    return with_json_fields(envelopes, "payload").selectExpr(
        "*",
        "IF(names IS NULL, payload, NULL) AS raw_line",
        "IF(names IS NULL, 'invalid_json', NULL) AS failure_reason",
    )


def append_source_field(records: DataFrame) -> DataFrame:
    """Append the ``source`` column as each record's last field, removing any existing field with that exact name."""
    return records.withColumns(
        {
            "names": expr("concat(array_remove(names, 'source'), array('source'))"),
            "vals": expr(f"concat({_VALUES_WITHOUT_SOURCE}, array(source))"),
        }
    )


def drop_json_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Drop the given fields from each record, matching names exactly."""

    def should_keep(name: Column) -> Column:
        return ~name.isin(*field_names)

    retained_vals = F.filter("vals", lambda _, i: should_keep(col("names")[i]))
    return records.withColumn("vals", retained_vals).withColumn(
        "names", F.filter("names", should_keep)
    )


def with_fingerprint(envelopes: DataFrame, excluding: Sequence[str] = ()) -> DataFrame:
    """Add the MD5 ``fingerprint`` of the payload text.

    If ``excluding`` is given, the remaining fields are hashed as compact JSON, which also normalizes
    whitespace and escapes. A payload that is not a JSON object is hashed unchanged.
    """
    if not excluding:
        return envelopes.withColumn("fingerprint", md5("payload"))
    records = drop_json_fields(with_json_fields(envelopes, "payload"), excluding)
    fingerprint = md5(coalesce(to_json_object("names", "vals"), "payload"))
    return records.select(*envelopes.columns, fingerprint.alias("fingerprint"))


def _with_parsed_fields(rows: DataFrame, json_col: str) -> DataFrame:
    return computed_once(with_parsed_object(rows, json_col), "parsed").withColumns(
        {
            "names": array_distinct("parsed.names"),
            "vals": last_value_per_name("parsed.names", "parsed.vals"),
        }
    )
