"""Streaming deduplication that emits records either immediately or when their session closes.

``dropDuplicatesWithinWatermark`` does not extend the deduplication window when a duplicate arrives, and a
streaming ``session_window`` silently drops late rows and never emits its final sessions. These jobs therefore
run the batch operator on each micro-batch and carry the few open sessions over to the next.

The input is a stream of envelopes with a ``fingerprint`` column, which is the deduplication key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.concurrency import run_concurrently
from quayside.operators.json_records import (
    parse_payloads,
    append_source_field,
    with_fingerprint,
)
from quayside.operators.sessions import Sessionizer, select_retained_rows
from quayside.options import InvalidOptions
from quayside.sinks.failsafe import FailSafeSink
from quayside.storage.progress import StateSnapshots, RowBuffer, JobState, Journal
from quayside.storage.scratch import caching
from quayside.streaming.job import BatchWriter, StreamJob
from quayside.streaming.recent import BatchTimeRange, RecentFingerprints


class DeliveryDedup(StreamJob):
    """Emits a payload in the batch it arrives in, then drops duplicates until none has arrived for the session gap.

    The envelopes must arrive in ``sessionizer.time`` order.
    """

    def __init__(
        self,
        envelopes: DataFrame,
        state: JobState,
        writer: BatchWriter,
        sessionizer: Sessionizer = Sessionizer(time="delivered_at"),
    ):
        super().__init__(state)
        self._envelopes = envelopes
        self._passed = writer
        self._time = sessionizer.time
        self._recent = RecentFingerprints(state, sessionizer)

    def stream(self) -> DataFrame:
        return self._envelopes

    def process(self, rows: DataFrame, batch_id: int) -> None:
        if time_range := BatchTimeRange.of(rows, self._time):
            with caching() as cache:
                self._passed(
                    self._recent.pass_new(rows, time_range, batch_id, cache),
                    self.state.batch_name(batch_id),
                )


class EventTimeDedup(StreamJob):
    """Emits the first envelope of each session, with its ``members``, once the watermark closes the session.

    A batch's watermark is the maximum event time of all earlier batches minus ``lateness_seconds``. Rows
    older than the watermark are excluded from sessions and sent to ``late_writer``.
    """

    def __init__(
        self,
        envelopes: DataFrame,
        state: JobState,
        kept: BatchWriter,
        late_writer: BatchWriter,
        sessionizer: Sessionizer = Sessionizer(),
        lateness_seconds: int = 0,
    ):
        super().__init__(state)
        self._envelopes = envelopes
        self._kept = kept
        self._late = late_writer
        self._sessions = sessionizer
        self._lateness_seconds = lateness_seconds
        state_df = sessionizer.spans(envelopes, sessionizer.first_row(envelopes)).drop(
            "cell"
        )
        self._open = StateSnapshots(state.folder / "sessions", state_df.schema)

    def stream(self) -> DataFrame:
        return self._envelopes

    def process(self, rows: DataFrame, batch_id: int) -> None:
        # Batches use even steps, reserving the odd steps for a ``close`` after any batch.
        step = 2 * batch_id
        batch_name = self.state.batch_name(batch_id)
        sessionizer = self._sessions
        state_df = self._open.before(step)
        is_late = coalesce(
            col(sessionizer.time) < self._watermark(state_df), lit(False)
        )
        spans = sessionizer.spans(
            rows.filter(~is_late), sessionizer.first_row(rows)
        ).drop("cell")

        with caching() as cache:
            by_block = cache(
                sessionizer.merge_by_block(
                    spans if state_df is None else spans.unionByName(state_df)
                )
            )
            # Computing the watermark populates the cache, so the concurrent writes do not race to fill it.
            is_closed = coalesce(
                col("last_ts") <= self._watermark(by_block, sessionizer.gap_seconds),
                lit(False),
            )
            sessions = sessionizer.merge(by_block, edges_only=True)
            writes = [
                lambda: self._kept(
                    select_retained_rows(sessions.filter(is_closed), "members"),
                    batch_name,
                ),
                lambda: self._late(rows.filter(is_late), f"{batch_name}-late"),
                lambda: self._open.save(step, sessions.filter(~is_closed)),
            ]
            run_concurrently(rows.sparkSession, writes)

    def close(self) -> None:
        """Flush the remaining open sessions. Call this once the input has ended and the job has caught up."""
        step = self._open.last_step()
        if step is None or step % 2:
            return
        open_sessions = self._open.before(step + 1)
        self._kept(
            select_retained_rows(open_sessions, "members"),
            self.state.batch_name(f"{step // 2}-close"),
        )
        self._open.save(step + 1, open_sessions.limit(0))

    def _watermark(
        self, sessions: DataFrame | None, extra_delay_seconds: int = 0
    ) -> Column:
        """Return the watermark minus ``extra_delay_seconds``, or null if there are no sessions.

        The latest session is never closed, so the watermark can always be derived from the open sessions.
        """
        if sessions is None or not (
            time_range := BatchTimeRange.of(sessions, "last_ts")
        ):
            return lit(None).cast("timestamp")
        return time_range.before_end(self._lateness_seconds + extra_delay_seconds)


class AnyOrderDedup(StreamJob):
    """Computes exact sessions for an out-of-order stream and emits them on ``close``.

    Each batch only appends its spans. They are merged once, by ``close``.
    """

    def __init__(
        self,
        envelopes: DataFrame,
        state: JobState,
        kept: BatchWriter,
        sessionizer: Sessionizer = Sessionizer(),
    ):
        super().__init__(state)
        self._envelopes = envelopes
        self._kept = kept
        self._sessions = sessionizer
        self._spans = RowBuffer(state.folder / "spans")
        self._closes = Journal(state.folder / "closes")

    def stream(self) -> DataFrame:
        return self._envelopes

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._spans.add(batch_id, self._spans_of(rows))

    def start(self) -> StreamingQuery:
        raise InvalidOptions(
            "an endless job would never write anything without a bound on lateness_seconds"
        )

    def close(self) -> None:
        """Emit the sessions of all batches since the last close. Call this once the job has caught up."""
        if self.has_interrupted_batch():
            self.catch_up()
        close_count = len(self._closes)
        # The previous close may have been interrupted, in which case it must be retried over the same batches.
        for close_id in range(max(0, close_count - 1), close_count + 1):
            batch_ids = range(
                self._closes.get(close_id - 1, 0),
                self._closes.put(close_id, self._spans.end()),
            )
            batch_name = self.state.batch_name(f"close-{close_id}")
            if batch_ids and not self.state.is_done(batch_name):
                spans = self._spans.of(
                    batch_ids, self._spans_of(self._envelopes).schema
                )
                self._kept(
                    select_retained_rows(
                        self._sessions.opening(spans, repeated_cells=len(batch_ids) > 1)
                    ),
                    batch_name,
                )
                self.state.mark_done(batch_name)
                self._spans.release_before(batch_ids.stop)

    def _spans_of(self, df: DataFrame) -> DataFrame:
        return self._sessions.spans(df, self._sessions.first_row(df)).drop("members")


def build_envelope_ingest_job(
    envelopes: DataFrame,
    state: JobState,
    sink: FailSafeSink,
    sessionizer: Sessionizer = Sessionizer(),
    lateness_seconds: int | None = None,
) -> AnyOrderDedup | EventTimeDedup:
    """Build a job that deduplicates streaming JSON records, adds their source field and loads or dead-letters them.

    Late rows are never dropped. By default the stream may arrive in any order, and all output is
    written by ``close``. A long-running job needs ``lateness_seconds`` so that sessions can be written
    earlier; rows that exceed this threshold are deduplicated only against other late rows in their batch.
    """

    def write_batch(df: DataFrame, batch_name: str) -> None:
        sink.write(append_source_field(parse_payloads(df)), batch_name)

    def write_late_batch(df: DataFrame, batch_name: str) -> None:
        if not df.isEmpty():
            write_batch(sessionizer.deduplicate(df), batch_name)

    projected_df = envelopes.select(
        *dict.fromkeys(["payload", "source", sessionizer.time, *sessionizer.ties])
    )
    if lateness_seconds is None:
        return AnyOrderDedup(
            with_fingerprint(projected_df), state, write_batch, sessionizer
        )
    return EventTimeDedup(
        with_fingerprint(projected_df),
        state,
        write_batch,
        write_late_batch,
        sessionizer,
        lateness_seconds,
    )
