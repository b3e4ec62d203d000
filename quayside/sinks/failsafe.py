"""Fail-safe sink that writes each row to the target table or, with a failure reason, to the dead-letter table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.routing import (
    select_accepted_rows,
    rejected,
    route_records,
    route_rows,
)
from quayside.sinks.dead_letters import dead_letter_table, write_dead_letters
from quayside.sinks.retry import RetryPolicy
from quayside.sinks.tables import Table, open_table
from quayside.storage.scratch import caching

Formatter = Callable[[DataFrame], DataFrame]
Tap = Callable[[DataFrame], object]


@dataclass(frozen=True)
class FailSafeSink:
    """Writes valid rows to a target table and rejected rows to a dead-letter table, with retries."""

    target: Table
    dead_letters: Table
    retry: RetryPolicy = RetryPolicy()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        target_table: str,
        dead_letters_table: str,
        at_least_once: bool = False,
    ) -> FailSafeSink:
        """Raises ``MissingTable``, before anything is created, if the target does not exist."""
        target = open_table(spark, target_table, at_least_once)
        return cls(target, dead_letter_table(spark, dead_letters_table, at_least_once))

    def write(
        self,
        records_df: DataFrame,
        batch: str,
        tap: Tap | None = None,
        tapped: Sequence[str] = (),
    ) -> None:
        """Validate the records once against the target schema and append to both tables.

        The ``tap`` callback runs first, on the ``tapped`` columns of all records, and shares a cache with the writes.
        """
        self._append(route_records(records_df, self.target.schema), batch, tap, tapped)

    def write_rows(self, df: DataFrame, batch: str) -> None:
        """Like ``write``, but for typed columns, which are matched to the target schema by name."""
        self._append(route_rows(df, self.target.schema), batch)

    def _append(
        self,
        routed_df: DataFrame,
        batch: str,
        tap: Tap | None = None,
        tapped: Sequence[str] = (),
    ) -> None:
        with caching() as cache:
            routed_df = cache(
                routed_df.select("row", "table_row", "failure_reason", *tapped)
            )
            if tap is not None:
                tap(routed_df.select(*tapped))
            self.retry.run(
                lambda: self.target.append(select_accepted_rows(routed_df), batch)
            )
            self.retry.run(
                lambda: write_dead_letters(
                    rejected(routed_df), self.dead_letters, batch
                )
            )


def write_formatted(
    df: DataFrame,
    formatter: Formatter,
    target_table: str,
    dead_letters_table: str,
    batch: str,
    at_least_once: bool = False,
) -> None:
    """Apply ``formatter`` to any DataFrame and write the result, matching columns to the target by name.

    Column types are preserved, including arrays and structs. Rows with a missing required field or an
    incompatible value at any nesting level are dead-lettered. ``batch`` is the idempotency key: reusing
    it, as a retried ``foreachBatch`` does, appends nothing.
    """
    sink = FailSafeSink.open(
        df.sparkSession, target_table, dead_letters_table, at_least_once
    )
    sink.write_rows(formatter(df), batch)
