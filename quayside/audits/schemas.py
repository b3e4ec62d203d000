"""Dry-run schema validation for records and column profiling for loaded tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from quayside.operators.json_records import parse_payloads, append_source_field
from quayside.operators.routing import column_names, validate_records

_RULES_TYPE = (
    "array<struct<table_name: string, known: array<string>, required: array<string>>>"
)


def check_schema_compatibility(
    envelopes: DataFrame, table_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Count records and distinct sources per table, feed and validation result.

    Validation depends only on a record's field names and which values are null. Records are grouped by
    this structure first, so the work per table scales with the number of files rather than records.
    """
    placeholders = expr("transform(vals, val -> left(val, 0)) AS vals")
    record_shapes = (
        append_source_field(parse_payloads(envelopes))
        .groupBy("source", "feed", "names", placeholders, "failure_reason")
        .agg(count("*").alias("records"))
    )
    rules = [
        struct(
            lit(name),
            column_names(schema.fields),
            column_names([f for f in schema if not f.nullable]),
        )
        for name, schema in table_schemas.items()
    ]
    validated = validate_records(
        record_shapes.select("*", inline(array(*rules).cast(_RULES_TYPE))),
        col("known"),
        col("required"),
    )
    return validated.groupBy(
        "table_name", "feed", expr("coalesce(failure_reason, 'ok') AS verdict")
    ).agg(F.sum("records").alias("records"), count_distinct("source").alias("sources"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column, including its null, empty and padded counts and its most frequent value."""
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("value", "column_name")
        .agg(count("*").alias("copies"))
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    placeholders = df.sparkSession.tvf.explode(lit(df.columns)).selectExpr(
        "col AS column_name", "0L AS copies"
    )
    metrics = (
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_count",
        "sum(IF(value = '', copies, 0)) AS empty_count",
        "sum(IF(startswith(value, ' ') OR endswith(value, ' '), copies, 0)) AS padded_count",
        "sum(IF(octet_length(value) > length(value), copies, 0)) AS non_ascii_count",
        "count(value) AS distinct_count",
        "bigint(max(length(value))) AS max_length",
        "min_by(value, IF(value IS NULL, NULL, struct(-copies, value))) AS top_value",
        "max(IF(value IS NULL, 0, copies)) AS top_count",
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*map(expr, metrics))
    )
