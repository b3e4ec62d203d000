"""Standalone jobs for the two stages of the file source: path discovery and file claiming."""

from pyspark.sql import DataFrame

from quayside.functions.paths import matches_glob
from quayside.operators.admission import first_upload_per_key
from quayside.options import FileIdentity
from quayside.storage.claims import ClaimLedger, build_claims
from quayside.storage.progress import JobState
from quayside.streaming.job import BatchWriter
from quayside.streaming.polls import LogPoller


class FileClaimJob(LogPoller):
    """Emits one claim per file, deduplicating across polls, restarts and previous runs.

    ``uploads`` is a stream returned by ``get_polled_uploads``. To use ``start``, its batches must not be size-limited.
    """

    def __init__(
        self,
        uploads: DataFrame,
        ledger: ClaimLedger,
        state: JobState,
        write_claims: BatchWriter,
        identity: FileIdentity = FileIdentity.STEM,
    ):
        metadata_df = uploads.select(
            "upload_id", "path", "uploaded_at", "poll_ts", "size_bytes"
        )
        super().__init__(lambda _: metadata_df, self._admit, state)
        self._ledger = ledger
        self._admitted = write_claims
        self._identity = identity

    def _admit(self, uploads: DataFrame, batch_name: str, step: int) -> None:
        candidates_df = build_claims(
            first_upload_per_key(uploads, "size_bytes", identity=self._identity),
            self.state.job_name,
        )
        self._admitted(
            self._ledger.draft(self._ledger.unclaimed(candidates_df), batch_name),
            batch_name,
        )
        self._ledger.publish(batch_name)
        self._ledger.compact()


class PathWatcher(FileClaimJob):
    """Emits each path matching a glob once, with its ``poll_ts`` and ``size_bytes``.

    Emitted paths are stored in a dedicated ledger, so memory usage does not grow with their number.
    """

    def __init__(
        self, uploads: DataFrame, glob: str, state: JobState, write_paths: BatchWriter
    ):
        def emit_paths(claims_df: DataFrame, batch_name: str) -> None:
            write_paths(
                claims_df.selectExpr(
                    "file_path AS path", "claimed_at AS poll_ts", "size_bytes"
                ),
                batch_name,
            )

        ledger = ClaimLedger(uploads.sparkSession, state.folder / "announced")
        super().__init__(
            uploads.filter(matches_glob("path", glob)),
            ledger,
            state,
            emit_paths,
            FileIdentity.PATH,
        )
