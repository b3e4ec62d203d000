"""Classify failed warehouse inserts as dead letters or retryable rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    coalesce,
    count,
    lit,
    max_by,
    min_by,
    struct,
    transform,
)

from quayside.functions.members import last_value_per_name, to_json_object

# Non-retryable error reasons. All others are transient.
PERMANENT_ERROR_REASONS = ("invalid", "invalidQuery", "notImplemented")


def get_permanent_failures(attempts: DataFrame) -> DataFrame:
    """Return one dead letter per permanently failed insert, from its first attempt with a permanent error."""
    earliest = min_by(struct("failed_at", "row_fields", "errors"), "attempt").alias(
        "attempt"
    )
    failed = (
        attempts.filter(_has_permanent_error())
        .groupBy("insert_id")
        .agg(earliest)
        .select("insert_id", "attempt.*")
    )
    reason = array_join(transform("errors", _format_error), "; ").alias(
        "failure_reason"
    )
    return _with_table_row(failed).select("insert_id", "failed_at", "table_row", reason)


def get_retryable_inserts(attempts: DataFrame) -> DataFrame:
    """Return one row per insert that had only transient failures, with the payload of its latest attempt."""
    unique_attempts = attempts.groupBy("insert_id", "attempt").agg(
        any_value(struct("table_name", "row_fields")).alias("sent"),
        F.min("failed_at").alias("failed_at"),
        bool_or(_has_permanent_error()).alias("lasting"),
    )
    inserts = unique_attempts.groupBy("insert_id").agg(
        max_by("sent", "attempt").alias("sent"),
        count("*").alias("attempts"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        bool_or("lasting").alias("lasting"),
    )
    return _with_table_row(inserts.filter("NOT lasting").select("*", "sent.*")).select(
        "insert_id",
        "table_name",
        "table_row",
        "attempts",
        "first_failed_at",
        "last_failed_at",
    )


def _has_permanent_error() -> Column:
    return coalesce(
        arrays_overlap("errors.reason", lit(list(PERMANENT_ERROR_REASONS))), lit(False)
    )


def _format_error(error: Column) -> Column:
    return array_join(
        array(error["reason"], error["location"], error["message"]), ":", ""
    )


def _with_table_row(inserts: DataFrame) -> DataFrame:
    with_named_fields = inserts.withColumn(
        "named", F.filter("row_fields", lambda field: field["name"].isNotNull())
    )
    row_json = to_json_object(
        array_distinct("named.name"), last_value_per_name("named.name", "named.value")
    )
    return with_named_fields.withColumn("table_row", row_json)
