"""Gap-based sessionization and deduplication of identical records.

Consecutive rows with the same ``fingerprint`` belong to one session if they are less than the gap
apart; an interval of exactly the gap starts a new session.

Sorting a fingerprint's rows in one task would fail if a single payload made up a third of the
stream. Rows are therefore pre-aggregated into *spans*, one per fingerprint and *cell* (a time bucket
as wide as the gap). Rows in a cell are less than a gap apart, so they always share a session. This
aggregation runs before the shuffle and yields at most one row per fingerprint and cell, regardless
of the number of duplicates. Spans are then sorted within *blocks* (larger time buckets), so the work
per task does not grow with the length of the history either.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from quayside.functions.clock import MICROS, floor_time, micros_between, add_seconds
from quayside.operators.barrier import computed_once
from quayside.options import DEFAULT_GAP_SECONDS

CELLS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Sessionizer:
    """Group rows into sessions using an inactivity gap, a timestamp column and tiebreaker columns."""

    gap_seconds: int = DEFAULT_GAP_SECONDS
    time: str = "arrival_ts"
    ties: Sequence[str] = ("source", "envelope_id")

    @property
    def order(self) -> list[str]:
        """The columns that order rows within a session."""
        return [self.time, *self.ties]

    def deduplicate(self, rows: DataFrame) -> DataFrame:
        """Return the first row of each session."""
        return select_retained_rows(
            self.opening(self.spans(rows, self.first_row(rows)))
        )

    def deduplicate_counting(self, rows: DataFrame) -> DataFrame:
        """Return the first row of each session, with the session's row count in ``members``."""
        return select_retained_rows(
            self.merge(self.spans(rows, self.first_row(rows))), "members"
        )

    def by_source(self, rows: DataFrame) -> DataFrame:
        """Compute ``first_ts``, ``last_ts`` and ``members`` per session and ``source`` in a single scan."""
        spans = (
            self.with_cell(rows)
            .groupBy("fingerprint", "cell", "source")
            .agg(*self.extent())
        )
        return (
            self.label(spans)
            .groupBy("fingerprint", "session_start", "source")
            .agg(*_build_span_aggregates())
        )

    def summarise(self, rows: DataFrame) -> DataFrame:
        """Return one row per session, with its exclusive ``session_end`` and ``members`` and ``sources`` counts."""
        return (
            self.by_source(rows)
            .groupBy("fingerprint", "session_start")
            .agg(
                add_seconds(F.max("last_ts"), self.gap_seconds).alias("session_end"),
                F.sum("members").alias("members"),
                count("source").alias("sources"),
            )
        )

    def first_row(self, rows: DataFrame) -> Column:
        """Build the ``kept`` aggregate: the earliest row, as a struct that sorts by timestamp and tiebreakers."""
        other_cols = [
            name for name in rows.columns if name not in (*self.order, "fingerprint")
        ]
        return F.min(struct(*self.order, *other_cols)).alias("kept")

    def spans(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute ``first_ts``, ``last_ts``, ``members`` and any extra ``aggregates`` per fingerprint and cell."""
        return (
            self.with_cell(rows)
            .groupBy("fingerprint", "cell")
            .agg(*self.extent(), *aggregates)
        )

    def opening(self, spans: DataFrame, repeated_cells: bool = False) -> DataFrame:
        """Return the spans that start a session.

        With ``repeated_cells``, a cell may contain several spans, which must include ``kept``.

        A span can only continue a session from as far back as the previous cell, so blocks can be
        processed independently once the last cell of each is replicated into the next.
        """
        own_block = self._block("cell")
        next_cell_block = self._block(add_seconds("cell", self.gap_seconds))
        block_window = Window.partitionBy("fingerprint", "block").orderBy(
            "kept" if repeated_cells else "cell"
        )
        return (
            spans.withColumn(
                "block", explode(array_distinct(array(own_block, next_cell_block)))
            )
            .withColumn(
                "seen_until",
                F.max("last_ts").over(
                    block_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter((col("block") == own_block) & self._opens_session())
            .drop("block", "seen_until")
        )

    def label_within(
        self, spans: DataFrame, *keys: str, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``session_start`` to spans of any length, sorting each fingerprint and ``keys`` group in one task."""
        window = Window.partitionBy("fingerprint", *keys).orderBy(
            "first_ts", "last_ts", *ties
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        session_start = F.max(when(self._opens_session(), col("first_ts")))
        return (
            spans.withColumn("seen_until", F.max("last_ts").over(preceding_window))
            .withColumn(
                "session_start",
                session_start.over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .drop("seen_until")
        )

    def label(self, spans: DataFrame) -> DataFrame:
        """Add ``session_start`` to single-cell spans, scaling to any number of spans per fingerprint.

        Blocks are labelled independently. Only boundary sessions, at most two per block, are merged across blocks.
        """
        # Sort by every column so both uses below need the same shuffle and Spark can reuse the exchange.
        other_cols = [
            name
            for name in spans.columns
            if name not in ("fingerprint", "first_ts", "last_ts")
        ]
        labelled = self.label_within(
            spans.withColumn("block", self._block("first_ts")), "block", ties=other_cols
        )
        boundary_sessions = (
            labelled.filter(self._touches_edge())
            .groupBy("fingerprint", "block", col("session_start").alias("first_ts"))
            .agg(F.max("last_ts").alias("last_ts"))
        )
        start_corrections = (
            computed_once(
                self.label_within(boundary_sessions), "fingerprint", "block", "first_ts"
            )
            .filter("session_start < first_ts")
            .selectExpr(
                "fingerprint",
                "block",
                "struct(first_ts AS seeming, session_start AS actual) AS start",
            )
        )
        session_start = expr(
            "IF(session_start = start.seeming, start.actual, session_start)"
        )
        joined = labelled.join(start_corrections, ["fingerprint", "block"], "left")
        return joined.withColumn("session_start", session_start).drop("block", "start")

    def merge(self, spans: DataFrame, edges_only: bool = False) -> DataFrame:
        """Merge spans of any length that include ``kept`` into complete sessions, which can be merged again later.

        With ``edges_only``, ``spans`` must be a cached result of ``merge_by_block``. It is read twice, and
        only sessions at block boundaries are shuffled.
        """
        if not edges_only:
            return self._merge_within_blocks(self.merge_by_block(spans)).drop("block")
        complete_sessions = spans.filter("block IS NOT NULL")
        boundary_sessions = spans.filter("block IS NULL")
        return complete_sessions.unionByName(
            self._merge_within_blocks(boundary_sessions)
        ).drop("block")

    def merge_by_block(self, spans: DataFrame) -> DataFrame:
        """Merge spans within each block, setting ``block`` to null for sessions that may extend into another.

        A span is replicated into every block it overlaps, but its ``members`` are counted only in the first.
        """
        first_block, last_block = (
            unix_seconds(self._block(time_col)) for time_col in ("first_ts", "last_ts")
        )
        exploded = (
            spans.withColumn(
                "block",
                explode(sequence(first_block, last_block, lit(self._block_seconds))),
            )
            .withColumn(
                "members",
                when(col("block") == first_block, col("members")).otherwise(0),
            )
            .withColumn("block", timestamp_seconds("block"))
        )
        block_sessions = self._merge_within_blocks(exploded)
        return block_sessions.withColumn(
            "block", when(~self._touches_edge(), col("block"))
        )

    def with_cell(self, rows: DataFrame) -> DataFrame:
        """Add ``cell``, the start of the gap-wide time bucket that contains each row."""
        return rows.withColumn("cell", floor_time(self.time, self.gap_seconds))

    def extent(self) -> list[Column]:
        """Build the aggregates that compute a span's ``first_ts``, ``last_ts`` and ``members`` from its rows."""
        return [
            F.min(self.time).alias("first_ts"),
            F.max(self.time).alias("last_ts"),
            count("*").alias("members"),
        ]

    @property
    def _block_seconds(self) -> int:
        return CELLS_PER_BLOCK * self.gap_seconds

    def _block(self, time_col: Column | str) -> Column:
        return floor_time(time_col, self._block_seconds)

    def _touches_edge(self) -> Column:
        """Return whether a span extends into or beyond the first or last cell of its ``block``."""
        last_cell = add_seconds("block", self._block_seconds - self.gap_seconds)
        return (col("first_ts") < add_seconds("block", self.gap_seconds)) | (
            col("last_ts") >= last_cell
        )

    def _merge_within_blocks(self, spans: DataFrame) -> DataFrame:
        sessions = self.label_within(spans, "block").groupBy(
            "fingerprint", "block", "session_start"
        )
        return sessions.agg(
            *_build_span_aggregates(), F.min("kept").alias("kept")
        ).drop("session_start")

    def _opens_session(self) -> Column:
        return isnull("seen_until") | (
            micros_between("seen_until", "first_ts") >= self.gap_seconds * MICROS
        )


def _build_span_aggregates() -> list[Column]:
    """Build the aggregates that combine spans into their overall ``first_ts``, ``last_ts`` and ``members``."""
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("members").alias("members"),
    ]


def select_retained_rows(spans: DataFrame, *aggregate_cols: str) -> DataFrame:
    """Return the retained row of each span or session, along with any ``aggregate_cols``."""
    return spans.select("fingerprint", "kept.*", *aggregate_cols)
