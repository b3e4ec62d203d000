"""Plans that run the sinks in isolation: appending, dead-lettering and handling warehouse insert errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, nullif, trim

from quayside.operators.insert_errors import (
    get_permanent_failures,
    get_retryable_inserts,
)
from quayside.operators.json_records import parse_payloads, append_source_field
from quayside.operators.routing import select_accepted_rows, rejected, route_envelopes
from quayside.plans.dataset import (
    TARGET_SCHEMA,
    bucket_by_time,
    read,
    read_repartitioned,
)
from quayside.plans.workspace import (
    DEAD_LETTER_TABLE,
    TARGET_TABLE,
    Workspace,
    union_outcomes,
    read_outcomes,
)
from quayside.sinks.dead_letters import dead_letter_table, write_dead_letters
from quayside.sinks.failsafe import FailSafeSink, write_formatted
from quayside.sinks.tables import build_string_schema

REORDERED_SCHEMA = build_string_schema(["third", "fifth", "second", "first", "source"])
PEOPLE_COLUMNS = {
    "origin": "source",
    "surname": "first",
    "town": "second",
    "country": "third",
}
PEOPLE_SCHEMA = build_string_schema(
    PEOPLE_COLUMNS, required=["origin", "surname", "town"]
)
ORDERS_SCHEMA = """
    source string, order_no bigint NOT NULL, buyer string, quantity int, price decimal(12, 2), weight double,
    paid boolean, ordered_on date NOT NULL, sent_at timestamp
"""
ARCHIVE_SCHEMA = """
    insert_id bigint, attempt int, failed_at timestamp, row_fields array<struct<name: string, value: string>>,
    reasons array<string>, first_error struct<reason: string NOT NULL, location: string, message: varchar(32)>
"""


def append_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid envelopes to a populated table with a different column order, matching columns by name."""
    table = Workspace(spark).create_table(
        TARGET_TABLE, REORDERED_SCHEMA, read(spark, data_dir, "target_rows")
    )
    table.append(
        select_accepted_rows(
            route_envelopes(
                read_repartitioned(spark, data_dir, "envelopes"), table.schema
            )
        ),
        "envelopes",
    )
    return table.read()


def formatted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format target rows and write them to a table with required columns; return loaded and dead-letter rows."""
    workspace = Workspace(spark)
    people_table = workspace.create_table("people", PEOPLE_SCHEMA)
    rows = read_repartitioned(spark, data_dir, "target_rows")
    write_formatted(
        rows,
        as_people,
        people_table.name,
        workspace.table_name(DEAD_LETTER_TABLE),
        batch="people",
    )
    return union_outcomes(
        people_table.read(), workspace.table(DEAD_LETTER_TABLE).read()
    )


def as_people(rows: DataFrame) -> DataFrame:
    """Rename columns using ``PEOPLE_COLUMNS``, trim spaces and convert empty strings to null."""
    return rows.select(
        [
            nullif(trim(old_name), lit("")).alias(new_name)
            for new_name, old_name in PEOPLE_COLUMNS.items()
        ]
    )


def typed_target_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders into numeric, boolean, date and timestamp columns; return loaded and dead-letter rows."""
    workspace = Workspace(spark)
    orders_table = workspace.create_table("orders", ORDERS_SCHEMA)
    sink = FailSafeSink.open(
        spark, orders_table.name, workspace.table_name(DEAD_LETTER_TABLE)
    )
    sink.write(
        append_source_field(
            parse_payloads(read_repartitioned(spark, data_dir, "typed_envelopes"))
        ),
        batch="orders",
    )
    return read_outcomes(sink)


def nested_target_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive failed inserts as arrays and structs with nested constraints; return loaded and dead-letter rows."""
    workspace = Workspace(spark)
    archive_table = workspace.create_table("archive", ARCHIVE_SCHEMA)
    attempts = read(spark, data_dir, "insert_errors")
    write_formatted(
        attempts,
        as_archived,
        archive_table.name,
        workspace.table_name(DEAD_LETTER_TABLE),
        batch="archive",
    )
    return union_outcomes(
        archive_table.read(), workspace.table(DEAD_LETTER_TABLE).read()
    )


def as_archived(attempts: DataFrame) -> DataFrame:
    """Project attempts to the archive schema, keeping all error reasons but only the first error in full."""
    return attempts.selectExpr(
        "insert_id",
        "attempt",
        "failed_at",
        "row_fields",
        "errors.reason AS reasons",
        "get(errors, 0) AS first_error",
    )


def dead_letter_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized row and failure reason for each envelope that fails target schema validation."""
    return rejected(
        route_envelopes(
            read_repartitioned(spark, data_dir, "envelopes"), TARGET_SCHEMA
        ),
        "envelope_id",
    )


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append permanently failed inserts to a new dead-letter table, batched by failure time."""
    table = dead_letter_table(spark, Workspace(spark).table_name(DEAD_LETTER_TABLE))
    attempts = read(spark, data_dir, "insert_errors")
    failures_df = get_permanent_failures(attempts)
    is_second_bucket = bucket_by_time(attempts, "failed_at").eqNullSafe(1)
    for bucket, in_bucket in enumerate([~is_second_bucket, is_second_bucket]):
        write_dead_letters(
            failures_df.filter(in_bucket), table, batch=f"refused-{bucket}"
        )
    return table.read()


def retry_transient_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated rows to retry: those whose inserts failed only with transient errors."""
    return get_retryable_inserts(read(spark, data_dir, "insert_errors"))


def observe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rejected envelopes; return the metrics observed during the write and the stored row count."""
    table = dead_letter_table(spark, Workspace(spark).table_name(DEAD_LETTER_TABLE))
    dead_letters_df = rejected(
        route_envelopes(read_repartitioned(spark, data_dir, "envelopes"), TARGET_SCHEMA)
    )
    write_stats = write_dead_letters(dead_letters_df, table, batch="envelopes")
    failure_counts = {
        code: write_stats.by_code[code]
        for code in ("invalid_json", "duplicate_field", "unknown_field")
    }
    metrics = {
        "rows_seen": write_stats.rows,
        **failure_counts,
        "row_bytes": write_stats.row_bytes,
    }
    return table.read().agg(
        *[lit(value).cast("long").alias(name) for name, value in metrics.items()],
        count("*").alias("rows_written"),
    )
