"""Streaming job state that persists between batches and across restarts."""

import json
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.storage.files import (
    VersionedFolders,
    OwnedFolder,
    StorePath,
    find_next_sequence_number,
)
from quayside.storage.scratch import find_completed_write, write_attempt

_RUN_MARKER = "run-"


class JobState:
    """A job's checkpoint folder. Custom state is stored inside it, so it cannot outlive Spark's batch IDs."""

    def __init__(self, spark: SparkSession, state_dir: str, job_name: str):
        self.folder = StorePath(spark, state_dir)
        self.job_name = job_name

    @cached_property
    def run_name(self) -> str:
        """The run identifier. It is stable across restarts and changes on a fresh launch, when batch IDs reset."""
        markers = [name for name in self.folder.names() if name.startswith(_RUN_MARKER)]
        if not markers:
            markers = [f"{_RUN_MARKER}{self.job_name}.{uuid4().hex[:12]}"]
            (self.folder / markers[0]).touch()
        return markers[0].removeprefix(_RUN_MARKER)

    def batch_name(self, batch_id: int | str) -> str:
        """Return ``<job>.<run>.<batch>``, which is unique across all batches and jobs and stable across retries."""
        return f"{self.run_name}.{batch_id}"

    def is_done(self, batch_name: str) -> bool:
        return (self.folder / "done" / batch_name).exists()

    def first_undone(self, prefix: str) -> int:
        """Return the lowest ``n``, starting at 1, whose batch ``<prefix>-<n>`` is not marked done."""
        return find_next_sequence_number(
            lambda n: self.folder / "done" / self.batch_name(f"{prefix}-{n}"), start=1
        )

    def mark_done(self, batch_name: str) -> None:
        """Record completion of a batch that ran outside the stream, which Spark's checkpoint does not track."""
        (self.folder / "done" / batch_name).touch()


class StateSnapshots:
    """State passed from each step of a stream to the next, stored as one Parquet snapshot per step.

    A step reads only snapshots from earlier steps, so a retry never reads its own output.
    """

    def __init__(self, folder: StorePath, schema: StructType | str | None = None):
        self._folder = folder
        self._schema = schema
        self._saved = VersionedFolders()

    def before(self, step: int) -> DataFrame | None:
        """Return the latest snapshot before ``step``, or None if there is none."""
        snapshots = (
            find_completed_write(self._slot(previous_step))
            for previous_step in range(step - 1, -1, -1)
        )
        folder = next(filter(None, snapshots), None)
        return folder and folder.spark.read.load(str(folder), "parquet", self._schema)

    def last_step(self) -> int | None:
        """Return the latest step with a complete snapshot, if any."""
        steps = sorted(map(int, self._folder.data_names()), reverse=True)
        return next(
            (step for step in steps if find_completed_write(self._slot(step))), None
        )

    def save(self, step: int, df: DataFrame) -> None:
        """Save ``df`` as the state after ``step``, unless a previous attempt completed the write."""
        if not find_completed_write(self._slot(step)):
            self._saved.add(write_attempt(df.write, self._slot(step)))

    def _slot(self, step: int) -> StorePath:
        return self._folder / str(step)


class Journal:
    """Small JSON values indexed consecutively from 0. Entries are write-once, so retries see the same value."""

    def __init__(self, folder: StorePath):
        self._folder = folder

    def __len__(self) -> int:
        return find_next_sequence_number(self._file)

    def get(self, index: int, default: Any = None) -> Any:
        return (
            json.loads(self._file(index).read_text())
            if self._file(index).exists()
            else default
        )

    def put(self, index: int, value: Any) -> Any:
        """Write ``value`` if ``index`` has no entry yet, and return the stored value."""
        return json.loads(self._file(index).create_once(json.dumps(value)))

    def _file(self, index: int) -> StorePath:
        return self._folder / str(index)


class RowBuffer:
    """Buffers streaming rows for later processing. Each batch appends a folder that is never rewritten."""

    def __init__(self, folder: StorePath):
        self._folder = folder
        self._own: dict[int, OwnedFolder] = {}

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Store a batch's rows, unless a previous attempt completed the write."""
        if not find_completed_write(self._slot(batch_id)):
            self._own[batch_id] = write_attempt(df.write, self._slot(batch_id))

    def end(self) -> int:
        """Return the next batch ID, assuming every batch so far has been buffered."""
        return find_next_sequence_number(self._slot)

    def of(self, batch_ids: range, schema: StructType) -> DataFrame:
        folders = [
            str(find_completed_write(self._slot(batch_id))) for batch_id in batch_ids
        ]
        return self._folder.spark.read.schema(schema).parquet(*folders)

    def release_before(self, end_batch_id: int) -> None:
        """Delete the batches before ``end_batch_id`` that this process wrote. Retries must no longer need them."""
        for batch_id in [batch_id for batch_id in self._own if batch_id < end_batch_id]:
            self._own.pop(batch_id).discard()

    def _slot(self, batch_id: int) -> StorePath:
        return self._folder / str(batch_id)
