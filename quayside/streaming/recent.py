"""Stateful deduplication across micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from quayside.functions.clock import MICROS
from quayside.operators.sessions import Sessionizer, select_retained_rows
from quayside.storage.progress import StateSnapshots, JobState
from quayside.storage.scratch import Cache


@dataclass(frozen=True)
class BatchTimeRange:
    """The minimum and maximum timestamps of a batch, and its row count."""

    start_micros: int
    end_micros: int
    rows: int

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> BatchTimeRange | None:
        """Compute the time range of ``df``, or return None if it is empty."""
        start, end, count = df.select(
            unix_micros(F.min(time_col)), unix_micros(F.max(time_col)), F.count("*")
        ).first()
        return None if start is None else cls(start, end, count)

    def before_start(self, seconds: int) -> Column:
        return timestamp_micros(lit(self.start_micros - seconds * MICROS))

    def before_end(self, seconds: int) -> Column:
        return timestamp_micros(lit(self.end_micros - seconds * MICROS))


class RecentFingerprints:
    """Tracks when each fingerprint was last seen, expiring it once it has been inactive for the session gap."""

    def __init__(self, state: JobState, sessionizer: Sessionizer):
        self._store = StateSnapshots(
            state.folder / "recent", "fingerprint string, last_ts timestamp"
        )
        self._sessions = sessionizer

    def pass_new(
        self,
        df: DataFrame,
        time_range: BatchTimeRange,
        step: int,
        cache: Cache,
        will_remember: bool = False,
    ) -> DataFrame:
        """Return the rows that start a session. Dropped duplicates also update state, as they extend their session.

        Set ``will_remember`` if the caller caches the result and passes it to ``remember``. A single poll with
        no unexpired state is then not cached here as well, since its output contains all of its fingerprints.
        """
        sessionizer = self._sessions
        events_df = df.withColumn("is_new", lit(True))
        if (recent_df := self._still_recent(time_range, step)) is not None:
            events_df = events_df.unionByName(
                recent_df.withColumnRenamed("last_ts", sessionizer.time),
                allowMissingColumns=True,
            )
        spans_df = sessionizer.spans(events_df, sessionizer.first_row(events_df))

        # A single poll with no unexpired state (the common case) has one span per fingerprint, so no second shuffle.
        is_isolated_poll = (
            recent_df is None and time_range.start_micros == time_range.end_micros
        )
        if not (is_isolated_poll and will_remember):
            spans_df = cache(spans_df)
            unexpired_df = spans_df.filter(
                col("last_ts") > time_range.before_end(sessionizer.gap_seconds)
            )
            self._store.save(step, unexpired_df.select("fingerprint", "last_ts"))
        return (
            select_retained_rows(
                spans_df if is_isolated_poll else sessionizer.opening(spans_df)
            )
            .filter("is_new")
            .drop("is_new")
        )

    def remember(self, step: int, deduplicated_df: DataFrame) -> None:
        """Save the fingerprints of the rows returned by ``pass_new``, unless it already saved this step."""
        self._store.save(
            step,
            deduplicated_df.select(
                "fingerprint", col(self._sessions.time).alias("last_ts")
            ),
        )

    def _still_recent(self, time_range: BatchTimeRange, step: int) -> DataFrame | None:
        if (snapshot_df := self._store.before(step)) is None:
            return None
        recent_df = snapshot_df.filter(
            col("last_ts") > time_range.before_start(self._sessions.gap_seconds)
        )
        return None if recent_df.isEmpty() else recent_df
