"""Lookup of the lines and files that earlier batches read from a line log."""

from pyspark.sql import DataFrame

from quayside.sources.logs import LineLog
from quayside.storage.progress import StateSnapshots, JobState


class LineHistory:
    """Tracks the accepted files and the log parts that contain each poll's lines.

    A file's lines may arrive before or after the batch with its header. The log retains every line, so
    none is copied into state: when a poll reappears, its earlier lines are reread from the log.
    """

    def __init__(self, state: JobState, log: LineLog):
        self._log = log
        self._parts = StateSnapshots(
            state.folder / "log_parts", "poll_ts timestamp, log_part string"
        )
        self._files = StateSnapshots(
            state.folder / "files", "poll_ts timestamp, upload_id bigint, source string"
        )

    def record(self, batch_df: DataFrame, accepted_files: DataFrame, step: int) -> None:
        for snapshots, df in [
            (self._parts, batch_df.select("poll_ts", "log_part").distinct()),
            (self._files, accepted_files.select("poll_ts", "upload_id", "source")),
        ]:
            previous_df = snapshots.before(step)
            snapshots.save(
                step,
                (
                    df
                    if previous_df is None
                    else df.unionByName(previous_df).hint("rebalance")
                ),
            )

    def before(
        self, batch_df: DataFrame, step: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the lines and accepted files from earlier steps for the polls in ``batch_df``, if any."""
        if (log_parts := self._parts.before(step)) is None:
            return None
        polls = batch_df.select("poll_ts").distinct()
        log_parts = log_parts.join(polls, "poll_ts", "left_semi")
        if log_parts.isEmpty():
            return None
        lines = self._log.backlog().join(
            log_parts, ["poll_ts", "log_part"], "left_semi"
        )
        return lines, self._files.before(step).join(polls, "poll_ts", "left_semi")
