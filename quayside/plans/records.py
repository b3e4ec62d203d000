"""Plans that run each stage from JSON payloads to routed rows in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions.members import to_json_object, get_member_value
from quayside.operators.json_records import (
    parse_payloads,
    append_source_field,
    with_fingerprint,
)
from quayside.operators.routing import route_envelopes
from quayside.plans.dataset import (
    TARGET_SCHEMA,
    VALUE_COLUMNS,
    VOLATILE_FIELDS,
    read_repartitioned,
)


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two fingerprints per envelope: one of its payload text and one of its non-volatile fields."""
    stable_df = with_fingerprint(
        read_repartitioned(spark, data_dir, "envelopes"), excluding=VOLATILE_FIELDS
    )
    fingerprints_df = with_fingerprint(
        stable_df.withColumnRenamed("fingerprint", "stable_fingerprint")
    )
    return fingerprints_df.select("envelope_id", "fingerprint", "stable_fingerprint")


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into field names and values, appending its source file as the last field."""
    records_df = append_source_field(
        parse_payloads(read_repartitioned(spark, data_dir, "envelopes"))
    )
    return records_df.select("envelope_id", "names", "vals", "failure_reason")


def stamped_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON object with its ``source`` field set, along with any value that was overwritten."""
    records_df = parse_payloads(
        read_repartitioned(spark, data_dir, "envelopes")
    ).filter("failure_reason IS NULL")
    enriched_df = append_source_field(
        records_df.withColumn("replaced", get_member_value("names", "vals", "source"))
    )
    return enriched_df.select(
        "envelope_id", to_json_object("names", "vals").alias("stamped"), "replaced"
    )


def schema_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each envelope against the target schema, producing a loadable row or a dead letter with a reason."""
    return route_envelopes(
        read_repartitioned(spark, data_dir, "envelopes"), TARGET_SCHEMA
    ).select(
        "envelope_id",
        expr("IF(failure_reason IS NULL, 'loaded', 'dead') AS outcome"),
        "source",
        *[f"row.{name}" for name in VALUE_COLUMNS],
        "table_row",
        "failure_reason",
    )
