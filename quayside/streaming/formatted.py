"""A streaming job that writes any stream to the fail-safe sink."""

from pyspark.sql import DataFrame

from quayside.sinks.failsafe import FailSafeSink, Formatter
from quayside.storage.progress import JobState
from quayside.streaming.job import StreamJob


class FormattedWrite(StreamJob):
    """Transforms a stream with ``formatter``, then loads or dead-letters each row exactly once."""

    def __init__(
        self, rows: DataFrame, formatter: Formatter, state: JobState, sink: FailSafeSink
    ):
        super().__init__(state)
        self._rows = formatter(rows)
        self._sink = sink

    def stream(self) -> DataFrame:
        return self._rows

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._sink.write_rows(rows, self.state.batch_name(batch_id))
