"""Validate records against a table schema and route them to accepted rows or dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.conversions import JSON_OPTIONS
from quayside.functions.members import to_json_object, get_member_value
from quayside.operators.barrier import computed_once
from quayside.operators.fitting import (
    VALIDATION_ERROR_CODES,
    cast_to_type,
    get_validation_error,
)
from quayside.operators.json_records import parse_payloads, append_source_field

# Every failure reason begins with one of these codes; a record gets the first that applies.
FAILURE_CODES = ("invalid_utf8", "short_row", "invalid_json", *VALIDATION_ERROR_CODES)

_DUPLICATE_FIELDS_SQL = "filter(folded, (name, i) -> array_position(folded, name) <= i)"
_UNKNOWN_FIELDS_SQL = "array_except(folded, known_names)"
_MISSING_FIELDS_SQL = "filter(required_names, name -> get(vals, int(array_position(folded, name)) - 1) IS NULL)"


def _build_reason_sql(code: str, names_sql: str) -> str:
    return f"'{code}:' || array_join(sort_array(array_distinct({names_sql})), ',')"


_FAILURE_REASON_SQL = f"""
    CASE WHEN failure_reason IS NOT NULL THEN failure_reason
    WHEN size(array_distinct(folded)) < size(folded) THEN {_build_reason_sql("duplicate_field", _DUPLICATE_FIELDS_SQL)}
    WHEN size({_UNKNOWN_FIELDS_SQL}) > 0 THEN {_build_reason_sql("unknown_field", _UNKNOWN_FIELDS_SQL)}
    WHEN size(required_names) > 0 AND size({_MISSING_FIELDS_SQL}) > 0 THEN {_build_reason_sql("missing_required", _MISSING_FIELDS_SQL)}
    END
"""


def validate_records(
    records: DataFrame, known_names: Column, required_names: Column
) -> DataFrame:
    """Set ``failure_reason`` given a table's lowercase column names, and add lowercased field names as ``folded``."""
    schema_cols = {"known_names": known_names, "required_names": required_names}
    return (
        records.withColumns(
            {"folded": expr("transform(names, name -> lower(name))"), **schema_cols}
        )
        .withColumn("failure_reason", expr(_FAILURE_REASON_SQL))
        .drop(*schema_cols)
    )


def column_names(fields: list[StructField]) -> Column:
    """Return the lowercase names of ``fields`` as an array literal."""
    return lit([field.name.lower() for field in fields]).cast("array<string>")


def route_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate records against a table schema, matching field names case-insensitively.

    Accepted records get ``row``, a struct of the table's columns. Rejected records get a
    ``failure_reason`` and ``table_row``, the record as JSON. Values for non-string columns are
    cast strictly; see ``quayside.functions.conversions``.
    """
    validated = validate_records(records, column_names(schema.fields), column_names([]))
    source_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    row = struct(
        *[
            get_member_value("folded", "vals", field.name.lower()).alias(field.name)
            for field in schema
        ]
    )
    if source_schema != schema:
        validated = validated.withColumn("texts", row)
        row = cast_to_type(col("texts"), source_schema, schema)
        reason = coalesce(
            "failure_reason", get_validation_error(col("texts"), source_schema, schema)
        )
        validated = computed_once(validated, "texts").withColumn(
            "failure_reason", reason
        )
    validated = computed_once(validated, "failure_reason")

    row_json = coalesce(
        to_json_object("names", "vals"),
        expr("to_json(map('raw_line', raw_line, 'source', source))"),
    )
    return _with_outcome(validated, row, row_json).drop("texts")


def route_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Like ``route_records``, but for any DataFrame. Values stay typed; only rejected rows are serialized to JSON."""
    row = col("given")
    validated = rows.select(struct("*").alias("given"))
    validated = validated.withColumn(
        "failure_reason", get_validation_error(row, rows.schema, schema)
    )
    validated = computed_once(validated, "failure_reason")
    return _with_outcome(
        validated, cast_to_type(row, rows.schema, schema), to_json(row, JSON_OPTIONS)
    ).drop("given")


def route_envelopes(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON payloads, append the source field and route the resulting records."""
    return route_records(append_source_field(parse_payloads(envelopes)), schema)


def select_accepted_rows(routed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return accepted records in the table's schema, preceded by any ``passthrough_cols``."""
    return routed.filter("failure_reason IS NULL").select(*passthrough_cols, "row.*")


def rejected(routed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return rejected records as dead letters, preceded by any ``passthrough_cols``."""
    return routed.filter("failure_reason IS NOT NULL").select(
        *passthrough_cols, "table_row", "failure_reason"
    )


def _with_outcome(validated: DataFrame, row: Column, row_json: Column) -> DataFrame:
    is_accepted = isnull("failure_reason")
    return validated.withColumns(
        {"row": when(is_accepted, row), "table_row": when(~is_accepted, row_json)}
    )
