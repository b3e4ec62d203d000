"""File system operations missing from the DataFrame API, for any storage Spark can read."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems that expose partially written files, but whose rename is atomic and never overwrites.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "viewfs", "abfs", "abfss")


@dataclass(frozen=True)
class StorePath:
    """A file or folder accessed through the session's Hadoop file systems and credentials."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StorePath:
        return StorePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.location.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports its input files."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(self._last_parts(fs.listStatus(path), 1)) if fs.exists(path) else []
        )

    def data_names(self) -> list[str]:
        """Return the entry names in this folder that Spark does not treat as hidden."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a Hadoop glob pattern."""
        escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        fs, path = (StorePath(self.spark, escaped_location) / pattern)._resolve()
        return self._last_parts(fs.globStatus(path), pattern.count("/") + 1)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def touch(self) -> None:
        """Create an empty marker file, and its parent folder if needed."""
        fs, path = self._resolve()
        fs.create(path, True).close()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_once(self, text: str) -> str:
        """Create this small file if it does not exist, and return its stored contents.

        Creation is atomic, and exactly one of several concurrent writers succeeds.
        """
        try:
            self._create_whole(text.encode())
        except Py4JJavaError:
            if not self.exists():
                raise
        return self.read_text()

    def move_to(self, destination: StorePath) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, destination._hadoop_path()):
            raise OSError(f"could not move {self} to {destination}")

    def merge_into(self, destination: StorePath) -> None:
        """Move this folder's remaining contents into ``destination`` using Hadoop's output committer."""
        destination.make_folder()
        conf = self._java("org.apache.hadoop.conf.Configuration")(
            self.spark._jsc.hadoopConfiguration()
        )
        conf.set("mapreduce.fileoutputcommitter.algorithm.version", "2")
        attempt_id = self._java("org.apache.hadoop.mapreduce.TaskAttemptID")()
        task_context = self._java(
            "org.apache.hadoop.mapreduce.task.TaskAttemptContextImpl"
        )(conf, attempt_id)
        committer_cls = self._java(
            "org.apache.hadoop.mapreduce.lib.output.FileOutputCommitter"
        )
        committer_cls(destination._hadoop_path(), task_context).commitTask(
            task_context, self._hadoop_path()
        )

    def _create_whole(self, content: bytes) -> None:
        fs, path = self._resolve()
        scheme = fs.getUri().getScheme()
        if scheme != "file" and scheme not in _ATOMIC_RENAME_SCHEMES:
            _write_new_file(fs, path, content)
            return
        fs = fs.getRawFileSystem() if scheme == "file" else fs
        temp_path = path.suffix(f".{uuid4().hex}")
        _write_new_file(fs, temp_path, content)
        try:
            if scheme == "file":
                # Use a hard link, because a local rename would overwrite a concurrent writer's file.
                self._java("java.nio.file.Files").createLink(
                    *(fs.pathToFile(p).toPath() for p in (path, temp_path))
                )
            else:
                fs.rename(temp_path, path)
        finally:
            fs.delete(temp_path, False)

    def _last_parts(self, statuses: JavaObject, depth: int) -> list[str]:
        """Return the last ``depth`` components of each path.

        The paths are fetched from the JVM as one string, since a Py4J call per path would be much slower.
        """
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [
            "/".join(path.split("/")[-depth:]) for path in joined.split("\0") if path
        ]

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.location)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop_path()
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class OwnedFolder(StorePath):
    """A folder created by this process. Only these folders are ever deleted."""

    @classmethod
    def under(cls, parent: StorePath, prefix: str = "") -> OwnedFolder:
        """Return a path under ``parent`` with a unique random name."""
        return cls(parent.spark, str(parent / f"{prefix}{uuid4().hex}"))

    def inner(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, str(self / name))

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def discard_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits. It must already exist."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


class VersionedFolders:
    """Successive versions of a folder. The latest two are retained for retries and running queries."""

    def __init__(self) -> None:
        self._folders: deque[OwnedFolder] = deque()

    def add(self, folder: OwnedFolder) -> None:
        self._folders.append(folder)
        if len(self._folders) > 2:
            self._folders.popleft().discard()


def find_next_sequence_number(
    get_path: Callable[[int], StorePath], start: int = 0
) -> int:
    """Return the first unused number for files numbered consecutively from ``start``.

    Uses exponential search to avoid listing years of files.
    """
    bound = 1
    while get_path(start + bound - 1).exists():
        bound *= 2
    return start + bisect_left(
        range(bound - 1),
        True,
        lo=bound // 2,
        key=lambda n: not get_path(start + n).exists(),
    )


def _write_new_file(fs: JavaObject, path: JavaObject, content: bytes) -> None:
    stream = fs.create(path, False)
    stream.write(content)
    stream.close()
