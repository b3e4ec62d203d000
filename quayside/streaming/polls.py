"""Log-based and folder-based pollers that deliver files to a job in batches of complete polls."""

import logging
import time
from collections.abc import Callable, Iterable
from functools import reduce
from threading import RLock, Thread
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.clock import MICROS
from quayside.options import DEFAULT_BATCH_BYTES, DEFAULT_POLL_SECONDS
from quayside.storage.files import OwnedFolder
from quayside.storage.progress import RowBuffer, JobState, Journal
from quayside.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Takes the incoming rows, the batch name and an increasing sequence number, and returns
# whether there was anything to process. Must be idempotent.
PollHandler = Callable[[DataFrame, str, int], bool | None]

# The poll timestamp as an integer, so Parquet predicate pushdown can skip rows from other polls.
_POLL_COLUMN = "poll_micros"


class _DispatchPlan(NamedTuple):
    """The poll ranges to dispatch from rows staged before ``end_batch``, and the poll to defer, if any."""

    end_batch: int
    ranges: list[list[int]]
    kept_poll: int | None


class LogPoller(StreamJob):
    """Streams an arrival log whose files may contain polls out of order, and dispatches them in poll order.

    Micro-batches are staged first. Once all available input has been read, it is dispatched in ranges of
    complete polls. Each range is a single poll or totals at most ``max_batch_bytes`` in ``size_bytes``.

    A poll's minimum path and source are known only once it is complete, so the latest poll is deferred
    until a later one appears, its timestamp has passed and the log has been idle for two intervals, or
    ``close`` is called. ``fits_one_batch`` returns whether the entire log is within the batch size limit.

    ``read_arrivals`` takes a flag indicating whether its batches may be size-limited. In service mode the
    job never reaches the end of the log, so each batch must include all available files.
    """

    def __init__(
        self,
        read_arrivals: Callable[[bool], DataFrame],
        handler: PollHandler,
        state: JobState,
        poll_seconds: int = DEFAULT_POLL_SECONDS,
        fits_one_batch: Callable[[], bool] = lambda: False,
        max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    ):
        super().__init__(state, poll_seconds)
        self._arrivals = read_arrivals
        self._handle = handler
        self._fits_one_batch = fits_one_batch
        self._max_batch_bytes = max_batch_bytes
        self._staged_at = Journal(state.folder / "staged_at")
        self._staged = RowBuffer(state.folder / "staged")
        self._releases = Journal(state.folder / "releases")
        self._kept = RowBuffer(state.folder / "kept")
        self._steps = Journal(state.folder / "steps")
        self._is_last_batch = False
        self._is_service = False
        self._turn = RLock()

    def stream(self) -> DataFrame:
        return self._arrivals(not self._is_service)

    def process(self, df: DataFrame, batch_id: int) -> None:
        with self._turn:
            if batch_id > len(self._staged_at):
                raise RuntimeError(
                    f"{self.state.folder} has no record of earlier batches; use a new state folder"
                )
            self._finish_release()
            skip_staging = (
                self._is_last_batch
                and self._waiting(len(self._releases), batch_id) is None
            )
            if (
                self._staged_at.put(batch_id, None if skip_staging else time.time())
                is None
            ):
                self._hand_on(df, self.state.batch_name(batch_id))
                return
            poll_micros = coalesce(unix_micros("poll_ts"), lit(-(2**63)))
            self._staged.add(
                batch_id,
                df.withColumn(_POLL_COLUMN, poll_micros).sortWithinPartitions(
                    _POLL_COLUMN
                ),
            )
            if self._is_service:
                self._release()

    def start(self) -> StreamingQuery:
        if self.has_interrupted_batch():
            # Spark replays the interrupted batch as originally planned, which may cover only part of the backlog.
            self._read_backlog()
        self._is_service = True
        query = super().start()
        Thread(target=self._release_whenever_quiet, args=[query], daemon=True).start()
        return query

    def catch_up(self) -> list[str]:
        return self._read_backlog() + self._finish_release() + self._release()

    def close(self) -> list[str]:
        """Process the backlog, treating the latest poll as complete. Later polls may still arrive."""
        self._is_last_batch = (
            not self.has_interrupted_batch() and self._fits_one_batch()
        )
        try:
            return (
                self._read_backlog()
                + self._finish_release()
                + self._release(is_closing=True)
            )
        finally:
            self._is_last_batch = False

    def _read_backlog(self) -> list[str]:
        self._is_service = False
        return super().catch_up()

    def _release(self, is_closing: bool = False) -> list[str]:
        """Dispatch the pending polls that are complete. The plan is saved first so a retry uses the same ranges."""
        release_id = len(self._releases)
        end_batch = len(self._staged_at)
        if (pending_df := self._waiting(release_id, end_batch)) is None:
            return []
        poll_sizes = dict(
            pending_df.groupBy(_POLL_COLUMN)
            .agg(coalesce(F.sum("size_bytes"), lit(0)))
            .collect()
        )
        deferred_poll = (
            None
            if is_closing
            or not poll_sizes
            or self._is_quiet(max(poll_sizes), end_batch - 1)
            else max(poll_sizes)
        )
        if poll_sizes.keys() == {deferred_poll}:
            return []
        poll_sizes.pop(deferred_poll, None)
        self._releases.put(
            release_id,
            _DispatchPlan(
                end_batch,
                _plan_batch_ranges(sorted(poll_sizes.items()), self._max_batch_bytes),
                deferred_poll,
            ),
        )
        return self._finish_release()

    def _finish_release(self) -> list[str]:
        """Finish the latest dispatch plan. Return its name in a list, or an empty list if no work remained."""
        release_id = len(self._releases) - 1
        if release_id < 0 or self.state.is_done(
            release_name := self.state.batch_name(f"polls-{release_id}")
        ):
            return []
        plan = _DispatchPlan(*self._releases.get(release_id))
        pending_df = self._waiting(release_id, plan.end_batch)
        for index, (first, last) in enumerate(plan.ranges):
            self._hand_on(
                pending_df.filter(col(_POLL_COLUMN).between(first, last)).drop(
                    _POLL_COLUMN
                ),
                f"{release_name}-{index}",
            )
        if plan.kept_poll is not None:
            self._kept.add(
                release_id, pending_df.filter(col(_POLL_COLUMN) == plan.kept_poll)
            )
        self.state.mark_done(release_name)
        self._staged.release_before(plan.end_batch)
        self._kept.release_before(release_id)
        return [release_name]

    def _waiting(self, release_id: int, end_batch: int) -> DataFrame | None:
        """Return the pending rows for ``release_id``: the previously deferred poll plus the batches staged since."""
        previous_plan = _DispatchPlan(
            *self._releases.get(release_id - 1, (0, [], None))
        )
        staged_ids = [
            batch_id
            for batch_id in range(previous_plan.end_batch, end_batch)
            if self._staged_at.get(batch_id)
        ]
        buffer_ranges = (
            [(self._staged, range(staged_ids[0], end_batch))] if staged_ids else []
        )
        if previous_plan.kept_poll is not None:
            buffer_ranges.append((self._kept, range(release_id - 1, release_id)))
        if not buffer_ranges:
            return None
        schema = self.stream().withColumn(_POLL_COLUMN, unix_micros("poll_ts")).schema
        return reduce(
            DataFrame.union, (buffer.of(ids, schema) for buffer, ids in buffer_ranges)
        )

    def _hand_on(self, df: DataFrame, batch_name: str) -> None:
        if self.state.is_done(batch_name):
            return
        step = len(self._steps)
        if self._steps.get(step - 1) == batch_name:
            step -= 1
        self._handle(df, self._steps.put(step, batch_name), step)
        self.state.mark_done(batch_name)

    def _is_quiet(self, latest_poll_micros: int, last_batch_id: int) -> bool:
        return (
            time.time()
            >= max(self._staged_at.get(last_batch_id), latest_poll_micros / MICROS)
            + 2 * self._poll_seconds
        )

    def _release_whenever_quiet(self, query: StreamingQuery) -> None:
        """Flush the deferred poll on a timer, because Spark runs no micro-batches while the source is idle."""
        while query.isActive:
            with self._turn:
                try:
                    if query.lastProgress and not self.has_interrupted_batch():
                        self._finish_release()
                        self._release()
                except Exception:
                    log.exception(
                        "the held poll could not be written and will be tried again"
                    )
            time.sleep(self._poll_seconds)


def _plan_batch_ranges(
    poll_sizes: Iterable[tuple[int, int]], max_bytes: int
) -> list[list[int]]:
    """Return each batch's first and last poll, given sorted ``(poll, bytes)`` pairs. Polls are never split."""
    ranges, batch_bytes = [], 0
    for poll, size in poll_sizes:
        if not ranges or batch_bytes + size > max_bytes:
            ranges.append([poll, poll])
            batch_bytes = 0
        ranges[-1][1] = poll
        batch_bytes += size
    return ranges


class FolderPoller:
    """Lists the entire folder on every poll. Files are tracked only by their claims, so no other state grows.

    ``was_started`` returns whether a previous attempt already determined the files in a batch.
    """

    def __init__(
        self,
        list_files: Callable[[], DataFrame],
        handler: PollHandler,
        was_started: Callable[[str], bool],
        state: JobState,
        poll_seconds: int = DEFAULT_POLL_SECONDS,
    ):
        self._listing = list_files
        self._handle = handler
        self._was_begun = was_started
        self._state = state
        self._poll_seconds = poll_seconds

    def start(self) -> StreamingQuery:
        """Poll on every trigger of a rate stream that is used only as a timer."""
        ticks_df = (
            self._state.folder.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        checkpoint = OwnedFolder.under(self._state.folder / "clock")
        writer = ticks_df.writeStream.trigger(
            processingTime=f"{self._poll_seconds} seconds"
        )
        query = writer.foreachBatch(lambda *_: self.catch_up()).start(
            checkpointLocation=str(checkpoint)
        )
        checkpoint.discard_at_exit()
        return query

    def catch_up(self) -> list[str]:
        """Finish any interrupted poll, then poll once. Return the names of the batches that had work."""
        poll_id = self._state.first_undone("poll")
        batch_name = self._state.batch_name(f"poll-{poll_id}")
        is_resumed = self._was_begun(batch_name)
        if not self._handle(self._listing(), batch_name, poll_id):
            return []
        self._state.mark_done(batch_name)
        return [batch_name, *self.catch_up()] if is_resumed else [batch_name]

    def close(self) -> list[str]:
        """Equivalent to ``catch_up``, since this poller never defers a poll."""
        return self.catch_up()
