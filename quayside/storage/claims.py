"""Claim ledger that tracks which files have been processed."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    left,
    length,
    lit,
    map_from_arrays,
    max_by,
    struct,
)

from quayside.storage.files import (
    VersionedFolders,
    OwnedFolder,
    StorePath,
    find_next_sequence_number,
)
from quayside.storage.scratch import find_completed_write, read_folder, write_attempt

CLAIM_SCHEMA = "file_key string, file_path string, upload_id bigint, claimed_at timestamp, job string, held boolean"
LOCK_SUFFIX = ".lock"
COMPACT_AFTER_ENTRIES = 24

_CLAIM_DETAILS = ("file_path", "upload_id", "claimed_at", "job", "held")
_ENTRY_PREFIX = "entry="
_STAGING_DIR = "batches"


def build_claims(uploads_df: DataFrame, job_name: str) -> DataFrame:
    """Build a job's claims on uploads, one per ``file_key``, using the poll time as ``claimed_at``."""
    return uploads_df.selectExpr(
        "file_key",
        "path AS file_path",
        "upload_id",
        "poll_ts AS claimed_at",
        "true AS held",
        "size_bytes",
    ).withColumn("job", lit(job_name))


def claims_from_locks(locks_df: DataFrame) -> DataFrame:
    """Convert a listing of ``<stem>.lock`` objects to claims, ignoring names without that suffix."""
    lock_name = col("lock_name")
    return locks_df.filter(lock_name.endswith(LOCK_SUFFIX)).select(
        left(lock_name, length(lock_name) - len(LOCK_SUFFIX)).alias("file_key"),
        "claim_dir",
        "claimed_at",
        coalesce("held", lit(False)).alias("held"),
    )


def _get_latest_claims(history_df: DataFrame) -> DataFrame:
    latest = max_by(struct(*_CLAIM_DETAILS), "entry").alias("latest")
    return history_df.groupBy("file_key").agg(latest).select("file_key", "latest.*")


class ClaimLedger:
    """Stores claims as one Parquet directory per batch, so polled files can be checked with a join.

    A batch's claims are first staged, invisible to readers. They are committed by creating a numbered
    *entry*, a small pointer file to the staging directory. The only atomic operation required of the
    storage layer is put-if-absent. A file's latest entry determines whether its claim is held, and
    entries are never modified or deleted.
    """

    def __init__(self, spark: SparkSession, claim_dir: str | StorePath):
        self._spark = spark
        self._root = (
            StorePath(spark, claim_dir) if isinstance(claim_dir, str) else claim_dir
        )
        self._own_snapshots = VersionedFolders()

    def claims(self) -> DataFrame:
        """Return the latest state of every file that has ever been claimed."""
        return _get_latest_claims(self._history())

    def released(self) -> DataFrame:
        """Return the claims that have been released."""
        return self.claims().filter("NOT held")

    def unclaimed(self, files_df: DataFrame) -> DataFrame:
        """Return the rows of ``files_df`` whose ``file_key`` is not currently claimed."""
        entry_dirs = self._live_folders()
        if not entry_dirs:
            return files_df
        # A poll is much smaller than the ledger, so filter the ledger to the polled keys before any shuffle.
        matched_df = self._read(entry_dirs).join(files_df, "file_key", "left_semi")
        held_df = (
            matched_df.groupBy("file_key")
            .agg(max_by("held", "entry").alias("held"))
            .filter("held")
        )
        return files_df.join(held_df, "file_key", "left_anti")

    def next_number(self) -> int:
        """Return the sequence number of the next entry."""
        return find_next_sequence_number(self._entry, start=1)

    def is_drafted(self, batch: str) -> bool:
        """Return whether any attempt has already staged or committed the batch's claims."""
        return (
            self.is_published(batch)
            or find_completed_write(self._slot(batch)) is not None
        )

    def is_published(self, batch: str) -> bool:
        return self._entry_of(batch) is not None

    def draft(self, claims_df: DataFrame, batch: str) -> DataFrame:
        """Stage a batch's claims without committing them. A retry returns the first attempt's rows."""
        batch_dir = self._slot(batch)
        staging_dir = (
            self._entry_of(batch)
            or find_completed_write(batch_dir)
            or write_attempt(claims_df.write, batch_dir)
        )
        return read_folder(staging_dir, claims_df.schema)

    def publish(self, batch: str) -> None:
        """Commit a batch's staged claims."""
        while not self.is_published(batch):
            self._try_publish(
                find_completed_write(self._slot(batch)), batch, self.next_number()
            )

    def record(self, claims_df: DataFrame, batch: str) -> DataFrame:
        """Stage and commit claims in one step, and return the stored rows."""
        self.draft(claims_df, batch)
        self.publish(batch)
        return read_folder(self._entry_of(batch), claims_df.schema)

    def contend(self, claims_df: DataFrame, batch: str) -> DataFrame:
        """Claim the files that no other job holds, and return the acquired claims.

        Uses optimistic concurrency: claims are checked against all entries before the next sequence number.
        If another job commits that number first, the check is retried, so two jobs never acquire the same claim.
        """
        while not self.is_published(batch):
            entry_number = self.next_number()
            attempt_dir = OwnedFolder.under(self._slot(batch))
            self.unclaimed(claims_df).write.parquet(str(attempt_dir))
            if not self._try_publish(attempt_dir, batch, entry_number):
                attempt_dir.discard()
        return read_folder(self._entry_of(batch), claims_df.schema)

    def release(self, files_df: DataFrame) -> None:
        """Release the claims on the given ``file_key`` values so the next run can reprocess those files."""
        held_df = _get_latest_claims(
            self._history().join(files_df, "file_key", "left_semi")
        ).filter("held")
        self.record(held_df.withColumn("held", lit(False)), f"release-{uuid4().hex}")

    def compact(self, after_entries: int = COMPACT_AFTER_ENTRIES) -> None:
        """Compact the ledger into one snapshot once a read spans more than ``after_entries`` directories."""
        entry_dirs = self._live_folders()
        if len(entry_dirs) > max(after_entries, 1):
            self._own_snapshots.add(
                write_attempt(
                    _get_latest_claims(self._read(entry_dirs)).write,
                    self._snapshot(max(entry_dirs)),
                )
            )

    def _history(self) -> DataFrame:
        return self._read(self._live_folders())

    def _read(self, entry_dirs: dict[int, StorePath]) -> DataFrame:
        if not entry_dirs:
            return self._spark.createDataFrame([], f"{CLAIM_SCHEMA}, entry bigint")
        entry_number_by_dir = map_from_arrays(
            lit([path.name for path in entry_dirs.values()]), lit(list(entry_dirs))
        )
        claims_df = self._spark.read.schema(CLAIM_SCHEMA).parquet(
            *map(str, entry_dirs.values())
        )
        return claims_df.withColumn(
            "entry",
            entry_number_by_dir[expr("split_part(_metadata.file_path, '/', -2)")],
        )

    def _live_folders(self) -> dict[int, StorePath]:
        """Return the directories of the latest snapshot and all later entries, keyed by entry number."""
        entry_dirs = {}
        for entry_number in range(self.next_number() - 1, 0, -1):
            if snapshot_dir := find_completed_write(self._snapshot(entry_number)):
                return {**entry_dirs, entry_number: snapshot_dir}
            entry_dirs[entry_number] = (
                self._root / self._entry(entry_number).read_text()
            )
        return entry_dirs

    def _try_publish(
        self, staging_dir: StorePath, batch: str, entry_number: int
    ) -> bool:
        # This marker tells a restarted job which entries it may have committed.
        (self._slot(batch) / f"{_ENTRY_PREFIX}{entry_number}").touch()
        pointer = f"{_STAGING_DIR}/{batch}/{staging_dir.name}"
        return self._entry(entry_number).create_once(pointer) == pointer

    def _entry_of(self, batch: str) -> StorePath | None:
        attempted_entries = (
            self._root / name
            for name in self._slot(batch).names()
            if name.startswith(_ENTRY_PREFIX)
        )
        pointers = (entry.read_text() for entry in attempted_entries if entry.exists())
        return next(
            (
                self._root / pointer
                for pointer in pointers
                if pointer.startswith(f"{_STAGING_DIR}/{batch}/")
            ),
            None,
        )

    def _entry(self, entry_number: int) -> StorePath:
        return self._root / f"{_ENTRY_PREFIX}{entry_number}"

    def _snapshot(self, entry_number: int) -> StorePath:
        return self._root / "snapshots" / str(entry_number)

    def _slot(self, batch: str) -> StorePath:
        return self._root / _STAGING_DIR / batch
