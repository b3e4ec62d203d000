"""The base class and lifecycle shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.options import DEFAULT_POLL_SECONDS
from quayside.storage.progress import JobState

# A callback that takes a DataFrame and its batch name, e.g. ``Table.append``. It must be idempotent.
BatchWriter = Callable[[DataFrame, str], object]


class StreamJob(ABC):
    """A checkpointed query that passes each micro-batch to ``process``, which must be idempotent."""

    def __init__(self, state: JobState, poll_seconds: int = DEFAULT_POLL_SECONDS):
        self.state = state
        self._poll_seconds = poll_seconds

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch."""

    def start(self) -> StreamingQuery:
        """Start a long-running query that polls at the configured interval."""
        return self._start(processingTime=f"{self._poll_seconds} seconds")

    def catch_up(self) -> list[str]:
        """Resume from the checkpoint, process all available data and stop. Return the batch names."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        return [
            self.state.batch_name(progress.batchId)
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]

    def has_interrupted_batch(self) -> bool:
        """Return whether the checkpoint has a batch that was planned but not committed."""
        last_planned_id, last_committed_id = (
            max(
                map(int, filter(str.isdigit, (self.state.folder / log).names())),
                default=-1,
            )
            for log in ("offsets", "commits")
        )
        return last_planned_id > last_committed_id

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.stream().writeStream.trigger(**trigger).foreachBatch(self.process)
        return writer.start(checkpointLocation=str(self.state.folder))
