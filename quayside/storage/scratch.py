"""Storage for intermediate results that lets jobs survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quayside.session import overriding
from quayside.storage.files import OwnedFolder, StorePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Cache = Callable[[DataFrame], DataFrame]

_SUCCESS_MARKER = ".finished"

# Without this, a completed write's shuffle files remain until JVM garbage collection runs.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Without this, a cached batch keeps all its shuffle partitions, so even a small one writes a file per partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="quayside-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    return OwnedFolder.under(StorePath(spark, root), "quayside_")


def read_folder(folder: StorePath, schema: StructType | str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(str(folder))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage and giving Spark size statistics.

    The files are deleted when the application exits.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.parquet(str(folder))
    folder.discard_at_exit()
    return read_folder(folder, df.schema)


class ScratchSpace:
    """Context manager that keeps a job's intermediate tables in shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Self:
        self._freed_before = self._spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, self._freed_before)
        self.release(*self._folders)

    def store(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Like ``materialize``, with ``options`` for the Parquet writer."""
        folder = create_scratch_folder(self._spark)
        df.write.options(**options or {}).parquet(str(folder))
        materialized_df = read_folder(folder, df.schema)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for df in dfs:
            self._folders.pop(df).discard()


@contextmanager
def caching() -> Iterator[Cache]:
    """Yield a function that caches a DataFrame until the context exits. Lost cache blocks are recomputed."""
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            with overriding(df.sparkSession, _ADAPTIVE_CACHE_CONF):
                return df.persist()

        yield cache


def find_completed_write(base_dir: StorePath) -> StorePath | None:
    """Return the folder of the first completed ``write_attempt`` listed in ``base_dir``, if any."""
    completed = [
        name.removesuffix(_SUCCESS_MARKER)
        for name in base_dir.names()
        if name.endswith(_SUCCESS_MARKER)
    ]
    return base_dir / completed[0] if completed else None


def write_attempt(writer: DataFrameWriter, base_dir: StorePath) -> OwnedFolder:
    """Write Parquet to a new folder in ``base_dir``, then add a success marker. Failed attempts are never read."""
    attempt_dir = OwnedFolder.under(base_dir)
    writer.parquet(str(attempt_dir))
    (base_dir / f"{attempt_dir.name}{_SUCCESS_MARKER}").touch()
    return attempt_dir
