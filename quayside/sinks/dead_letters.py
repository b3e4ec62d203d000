"""Dead-letter table writes, with metrics and logging for rejected rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, expr, get_json_object, lit, substring_index

from quayside.operators.routing import FAILURE_CODES
from quayside.sinks.tables import Table, ensure_table, build_string_schema

log = logging.getLogger(__name__)

DEAD_LETTER_COLUMNS = ("table_row", "failure_reason")
DEAD_LETTER_SCHEMA = build_string_schema(
    DEAD_LETTER_COLUMNS, required=DEAD_LETTER_COLUMNS
)
MAX_LOGGED_CHARS = 500


@dataclass(frozen=True)
class RejectionMetrics:
    """Metrics observed during a single dead-letter write."""

    rows: int
    row_bytes: int
    by_code: dict[str, int]


def dead_letter_table(
    spark: SparkSession, name: str, at_least_once: bool = False
) -> Table:
    """Return the dead-letter table, creating it with two required string columns if it does not exist."""
    return ensure_table(spark, name, DEAD_LETTER_SCHEMA, at_least_once=at_least_once)


def with_parsed_source(dead_letters_df: DataFrame) -> DataFrame:
    """Add a ``source`` column from the ``table_row`` JSON. Parses only that field, which must come last."""
    source_json = concat(
        lit('{"source":'), substring_index("table_row", '"source":', -1)
    )
    return dead_letters_df.withColumn(
        "source", get_json_object(source_json, "$.source")
    )


def write_dead_letters(
    dead_letters_df: DataFrame, table: Table, batch: str
) -> RejectionMetrics | None:
    """Append ``dead_letters_df`` unchanged, and log a count and one example per failure code.

    Metrics are observed during the write, so they need no extra pass over the data. Returns None
    if a previous attempt already wrote the batch.
    """
    metric_exprs = ["count(*) AS rows", "sum(octet_length(table_row)) AS row_bytes"]
    for code in FAILURE_CODES:
        has_code = f"startswith(failure_reason, '{code}')"
        example = f"left(failure_reason || ' ' || table_row, {MAX_LOGGED_CHARS})"
        metric_exprs += [
            f"count_if({has_code}) AS {code}",
            f"min(IF({has_code}, {example}, NULL)) AS {code}_example",
        ]

    observation = Observation()
    if not table.append(
        dead_letters_df.observe(observation, *map(expr, metric_exprs)), batch
    ):
        return None
    metrics = observation.get
    for code in FAILURE_CODES:
        if metrics[code]:
            log.warning(
                "batch %s: %d rejected as %s, such as %r",
                batch,
                metrics[code],
                code,
                metrics[f"{code}_example"],
            )
    log.info(
        "batch %s: %d dead letters written to %s", batch, metrics["rows"], table.name
    )
    return RejectionMetrics(
        metrics["rows"],
        metrics["row_bytes"] or 0,
        {code: metrics[code] for code in FAILURE_CODES},
    )
