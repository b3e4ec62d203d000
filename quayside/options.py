"""Configuration options for an ingestion job."""

import re
from dataclasses import dataclass
from enum import StrEnum

DEFAULT_POLL_SECONDS = 30
DEFAULT_GAP_SECONDS = 10
DEFAULT_DELIMITER = ","
DEFAULT_BATCH_BYTES = 16 * 2**30
MATCH_ALL_GLOB = "**"


class InvalidOptions(ValueError):
    """Raised when the job options are invalid."""


class InputFormat(StrEnum):
    """Supported input source formats."""

    FOLDER = "folder"
    UPLOADS = "uploads"
    PACKED_UPLOADS = "packed-uploads"
    LINES = "lines"


class FileIdentity(StrEnum):
    """The deduplication key for files: the file name without its extension, or the full path."""

    STEM = "stem"
    PATH = "path"


@dataclass(frozen=True)
class IngestOptions:
    """Options shared by the streaming and backfill jobs, validated on construction.

    Attributes:
        input_path: The landing folder, a glob such as ``landing/*/*.csv``, or a Parquet log of uploads or lines.
        claim_dir: The directory that tracks processed files. Using a new one reprocesses all input.
        target_table: The existing catalog table that receives accepted rows.
        dead_letter_table: The table for rejected rows, created if needed.
        input_format: The format of the source at ``input_path``.
        path_glob: Only files whose full relative path matches are read.
        poll_seconds: The interval between polls of the input.
        gap_seconds: Identical records are duplicates if they arrive less than this many seconds apart.
        delimiter: The literal field separator.
        file_identity: The key used for file claims.
        job_name: Namespaces the claims and progress of jobs that share a claim directory.
        state_dir: Stores stream progress and recent fingerprints; by default inside ``claim_dir``.
        quarantine_table: The table listing corrupt files; by default named after ``dead_letter_table``.
        shared_claims: Set when several jobs use ``claim_dir`` concurrently.
        released_only: Process only files whose claims have been released, skipping new files.
        skip_hidden: In a landing folder, skip files and folders whose names begin with ``_`` or ``.``.
            The number skipped is logged.
        max_batch_bytes: The maximum input size per batch when processing a backlog from a Parquet log.
            A single poll that exceeds it forms its own batch.
        at_least_once: Allow tables other than plain Parquet, where a retry may write duplicate rows.
    """

    input_path: str
    claim_dir: str
    target_table: str
    dead_letter_table: str
    input_format: InputFormat = InputFormat.FOLDER
    path_glob: str = MATCH_ALL_GLOB
    poll_seconds: int = DEFAULT_POLL_SECONDS
    gap_seconds: int = DEFAULT_GAP_SECONDS
    delimiter: str = DEFAULT_DELIMITER
    file_identity: FileIdentity = FileIdentity.STEM
    job_name: str = "ingest"
    state_dir: str | None = None
    quarantine_table: str | None = None
    shared_claims: bool = False
    released_only: bool = False
    skip_hidden: bool = False
    max_batch_bytes: int = DEFAULT_BATCH_BYTES
    at_least_once: bool = False

    def __post_init__(self) -> None:
        for name in (
            "input_path",
            "claim_dir",
            "target_table",
            "dead_letter_table",
            "delimiter",
        ):
            if not getattr(self, name):
                raise InvalidOptions(f"{name} must not be empty")
        for name in ("poll_seconds", "gap_seconds", "max_batch_bytes"):
            if getattr(self, name) < 1:
                raise InvalidOptions(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.input_format == InputFormat.FOLDER and self.path_glob not in (
            MATCH_ALL_GLOB,
            self.folder_and_glob[1],
        ):
            raise InvalidOptions(
                "give the pattern in input_path or as path_glob, not in both"
            )
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.job_name):
            raise InvalidOptions(
                f"job_name {self.job_name!r} cannot be used in file names"
            )

    @property
    def folder_and_glob(self) -> tuple[str, str]:
        """The base folder to watch, which ends before the first wildcard, and the glob pattern relative to it."""
        wildcard = re.search(r"[^/]*[*?]", self.input_path)
        if wildcard is None:
            return self.input_path, self.path_glob
        return (
            self.input_path[: wildcard.start()] or ".",
            self.input_path[wildcard.start() :],
        )

    @property
    def state_location(self) -> str:
        return self.state_dir or f"{self.claim_dir}/_jobs/{self.job_name}"

    @property
    def quarantine_name(self) -> str:
        return self.quarantine_table or f"{self.dead_letter_table}_files"
