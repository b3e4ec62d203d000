"""The ingestion job: claim each file once, parse it using its header, deduplicate, then load or dead-letter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.paths import file_name
from quayside.operators.admission import first_upload_per_key, with_file_key
from quayside.operators.csv_records import deduplicate_per_poll, key_by_content
from quayside.operators.json_records import append_source_field
from quayside.operators.sessions import Sessionizer
from quayside.options import IngestOptions, InputFormat
from quayside.sinks.failsafe import FailSafeSink
from quayside.sources.base import FileSource
from quayside.sources.folder import LandingFolder
from quayside.sources.logs import LineLog, CompressedUploadLog, UploadLog
from quayside.storage.claims import ClaimLedger, build_claims
from quayside.storage.progress import JobState
from quayside.storage.scratch import Cache, caching
from quayside.streaming.line_history import LineHistory
from quayside.streaming.polls import FolderPoller, LogPoller
from quayside.streaming.recent import BatchTimeRange, RecentFingerprints

SOURCES = {
    InputFormat.FOLDER: LandingFolder,
    InputFormat.UPLOADS: UploadLog,
    InputFormat.PACKED_UPLOADS: CompressedUploadLog,
    InputFormat.LINES: LineLog,
}


class IngestJob:
    """Loads incoming CSV files into a table. Run it with ``start``, ``catch_up``, ``close`` or ``backfill``.

    Each batch persists its file list, appends to the target, appends to the dead-letter table and only then
    claims the files. Every step is idempotent, so a crash between any two neither loses nor duplicates
    rows. Jobs that share a claim ledger must claim first instead, so that only one of them reads each
    file; after a crash, the job that holds the claims finishes those files when it restarts.

    The constructor raises ``MissingTable`` if the target table does not exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: IngestOptions,
        *,
        source: FileSource | None = None,
        sink: FailSafeSink | None = None,
        ledger: ClaimLedger | None = None,
    ):
        self.options = options
        self.state = JobState(spark, options.state_location, options.job_name)
        tables = options.target_table, options.dead_letter_table
        self.sink = sink or FailSafeSink.open(
            spark, *tables, at_least_once=options.at_least_once
        )
        self.source = source = source or SOURCES[options.input_format](spark, options)
        self.ledger = ledger or ClaimLedger(spark, options.claim_dir)
        sessionizer = Sessionizer(options.gap_seconds, time="poll_ts", ties=["source"])
        self._recent = RecentFingerprints(self.state, sessionizer)
        self._history = (
            LineHistory(self.state, source) if isinstance(source, LineLog) else None
        )
        poller_args = self.state, options.poll_seconds
        if isinstance(source, LandingFolder):
            self._handle = self._ingest_listed
            self._polls = FolderPoller(
                source.backlog, self._handle, self.ledger.is_drafted, *poller_args
            )
        else:
            self._handle = self._ingest
            self._polls = LogPoller(
                source.stream,
                self._handle,
                *poller_args,
                source.fits_one_batch,
                options.max_batch_bytes,
            )

    def start(self) -> StreamingQuery:
        """Start a long-running query that polls at the configured interval."""
        return self._polls.start()

    def catch_up(self) -> list[str]:
        """Process the data that has arrived since the last run, and return the batch names.

        The latest poll of a log may be incomplete, so it is deferred to a later run.
        """
        return self._polls.catch_up()

    def close(self) -> list[str]:
        """Like ``catch_up``, for an input whose latest poll is known to be complete."""
        return self._polls.close()

    def backfill(self) -> None:
        """Load all unclaimed files as one batch job, as if a single poll had found them.

        Calling this again after a failure resumes that backfill instead of starting a new one.
        """
        batch_name = self.state.batch_name(
            f"backfill-{self.state.first_undone('backfill')}"
        )
        self._handle(
            self.source.backlog().withColumn("poll_ts", current_timestamp()),
            batch_name,
            None,
        )
        self.state.mark_done(batch_name)

    def _ingest_listed(
        self, listing: DataFrame, batch_name: str, step: int | None
    ) -> bool:
        """Ingest a folder listing, excluding claimed files before opening any. Return whether a batch was run."""
        with caching() as cache:
            files = with_file_key(listing, self.options.file_identity)
            files = cache(self._only_wanted(self.ledger.unclaimed(cache(files))))
            if files.isEmpty() and not self.ledger.is_drafted(batch_name):
                return False
            self._ingest(files, batch_name, step)
        return True

    def _ingest(self, batch_df: DataFrame, batch_name: str, step: int | None) -> None:
        """Process one batch. ``step`` is its position in the poll sequence, or None for a backfill."""
        with caching() as cache:
            claims = self._admit(
                self.source.candidates(batch_df, batch_name, cache), batch_name, cache
            )
            accepted_files = claims.selectExpr(
                "upload_id", "file_path AS path", "size_bytes", "claimed_at AS poll_ts"
            )
            accepted_files = accepted_files.withColumn("source", file_name("path"))
            batch_df, accepted_files, processed_keys = self._with_earlier_lines(
                batch_df, accepted_files, step, cache
            )
            if not (time_range := BatchTimeRange.of(accepted_files, "poll_ts")):
                return
            records = key_by_content(
                self.source.records(batch_df, accepted_files, time_range.rows, cache)
            )
            if processed_keys is not None:
                records = records.join(
                    processed_keys, processed_keys.columns, "left_anti"
                )
            if step is not None and self.source.sessions_span_polls():
                deduplicated_df = self._recent.pass_new(
                    records, time_range, step, cache, will_remember=True
                )
                save_fingerprints = partial(self._recent.remember, step)
                self.sink.write(
                    append_source_field(deduplicated_df),
                    batch_name,
                    tap=save_fingerprints,
                    tapped=["fingerprint", "poll_ts"],
                )
            else:
                self.sink.write(
                    append_source_field(deduplicate_per_poll(records)), batch_name
                )
        self.ledger.publish(batch_name)
        self.ledger.compact()

    def _with_earlier_lines(
        self,
        batch_df: DataFrame,
        accepted_files: DataFrame,
        step: int | None,
        cache: Cache,
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Add the lines and files that earlier batches of a line log read for the same polls.

        Also return the keys of the records those batches already processed, if any.
        """
        if self._history is None or step is None:
            return batch_df, accepted_files, None
        self._history.record(batch_df, accepted_files, step)
        if not (history := self._history.before(batch_df, step)):
            return batch_df, accepted_files, None
        lines, files = map(cache, history)
        processed_records = key_by_content(
            self.source.records(lines, files, files.count(), cache)
        )
        return (
            batch_df.unionByName(lines),
            accepted_files.unionByName(files, allowMissingColumns=True),
            processed_records.select("poll_ts", "fingerprint").distinct(),
        )

    def _admit(self, uploads: DataFrame, batch_name: str, cache: Cache) -> DataFrame:
        # The ledger evaluates the candidates more than once, so cache them to avoid rereading the files.
        first_uploads = first_upload_per_key(
            uploads, "size_bytes", identity=self.options.file_identity
        )
        candidate_claims = self._only_wanted(
            cache(build_claims(first_uploads, self.options.job_name))
        )
        if self.options.shared_claims:
            return self.ledger.contend(candidate_claims, batch_name)
        return self.ledger.draft(self.ledger.unclaimed(candidate_claims), batch_name)

    def _only_wanted(self, files: DataFrame) -> DataFrame:
        return (
            files.join(self.ledger.released(), "file_key", "left_semi")
            if self.options.released_only
            else files
        )
