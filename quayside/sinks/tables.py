"""Catalog table sinks."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    coalesce,
    from_json,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from quayside.concurrency import run_concurrently
from quayside.functions.schemas import (
    named,
    quoted,
    required_paths,
    with_constraints,
    without_constraints,
)
from quayside.storage.files import OwnedFolder, StorePath
from quayside.storage.progress import Journal
from quayside.storage.scratch import find_completed_write, write_attempt

# Spark drops NOT NULL constraints from Parquet tables, so required field paths are stored in this table property.
REQUIRED_COLUMNS_PROPERTY = "required_columns"

_VERSIONS_DIR = "_versions"
_BATCH_SEPARATOR = "~"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column values as strings. An unpartitioned table has the single partition ``()``.
Partition = tuple[str | None, ...]


class MissingTable(LookupError):
    """Raised when a required table does not exist."""


class UnsafeTable(ValueError):
    """Raised when a table does not support idempotent appends, so a retried batch could create duplicates."""


class ConcurrentAppendError(RuntimeError):
    """Raised when another writer modifies a table during a rewrite."""


def build_string_schema(
    column_names: Iterable[str], required: Iterable[str] = ()
) -> StructType:
    """Build a schema of string columns, nullable unless listed in ``required``."""
    required = set(required)
    return StructType(
        [StructField(name, StringType(), name not in required) for name in column_names]
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata. For DataSource V2 tables, only the table properties are available."""
    try:
        return json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
        )
    except AnalysisException as error:
        if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
        return {
            "table_properties": dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        }


def _to_sql_literal(value: str | None) -> str:
    return "NULL" if value is None else "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"


def open_table(spark: SparkSession, name: str, at_least_once: bool = False) -> Table:
    """Open an existing table. Raises ``MissingTable`` and creates nothing if it does not exist.

    Only unbucketed Parquet tables support exactly-once appends. Other tables raise
    ``UnsafeTable`` unless ``at_least_once`` is set.
    """
    if not spark.catalog.tableExists(name):
        raise MissingTable(
            f"table {name} does not exist; create it before starting the job"
        )
    metadata = _describe_table(spark, name)
    if (
        metadata.get("provider", "").lower() == "parquet"
        and "bucket_columns" not in metadata
    ):
        return ParquetTable(spark, name, metadata)
    if not at_least_once:
        raise UnsafeTable(
            f"{name} is not a plain Parquet table; set at_least_once to accept that retries repeat rows"
        )
    return Table(spark, name, metadata)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    at_least_once: bool = False,
) -> Table:
    """The table ``name``, created as an empty Parquet table if it does not exist."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"TBLPROPERTIES ('{REQUIRED_COLUMNS_PROPERTY}' = :required)",
        args={"required": json.dumps(list(required_paths(schema)))},
    )
    return open_table(spark, name, at_least_once)


class Table:
    """Any table that Spark can insert into. Its schema and constraints come from the catalog and are never altered."""

    def __init__(self, spark: SparkSession, name: str, metadata: dict | None = None):
        metadata = metadata or _describe_table(spark, name)
        self.spark = spark
        self.name = name
        self.partition_columns = metadata.get("partition_columns", [])
        properties = metadata.get("table_properties", {})
        required = {
            path.lower()
            for path in json.loads(properties.get(REQUIRED_COLUMNS_PROPERTY, "[]"))
        }
        self.schema = with_constraints(spark.table(name).schema, required)

    def read(self) -> DataFrame:
        """Refresh and read the table, so writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame, batch: str) -> bool:
        """Append by column name. Returns whether ``df`` was evaluated, which a replayed batch may skip."""
        self.conform(df).write.insertInto(self.name)
        return True

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema: fill missing columns with null, drop extras and enforce NOT NULL."""
        input_columns = {name.lower(): name for name in df.columns}
        columns = []
        for field in self.schema:
            name = input_columns.get(field.name.lower())
            value = lit(None) if name is None else named(name)
            if not field.nullable:
                value = coalesce(
                    value, raise_error(f"{self.name} requires a value for {field.name}")
                )
            columns.append(
                value.cast(without_constraints(field.dataType)).alias(field.name)
            )
        return df.select(columns)


class ParquetTable(Table):
    """A Parquet table with exactly-once appends, keyed by batch name.

    Each batch is fully written to a hidden staging directory, then its files are moved into the table.
    Repeating an append moves only the remaining files, so retries and redeliveries are idempotent
    without an extra column, and concurrent jobs never share a temporary directory. Only the batch's
    own partitions are accessed, both in the catalog and in storage.
    """

    def location(self, partition: Partition = ()) -> StorePath:
        return StorePath(
            self.spark,
            _describe_table(self.spark, f"{self.name} {self.clause(partition)}")[
                "location"
            ],
        )

    @cached_property
    def home(self) -> StorePath:
        """The table's original location, which holds its batch history and all later versions."""
        return StorePath(
            self.spark, str(self.location()).partition(f"/{_VERSIONS_DIR}/")[0]
        )

    def read_with_batch(self) -> DataFrame:
        """Read the table with the name of the ``batch`` that appended each row (empty for other writes)."""
        batch = regexp_extract("_metadata.file_name", f"^(.*){_BATCH_SEPARATOR}", 1)
        return self.read().withColumn("batch", batch)

    def append(self, df: DataFrame, batch: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch, re.ASCII):
            raise ValueError(f"the batch name {batch!r} cannot begin a file name")
        batch_dir = self.home / "_batches" / batch
        previous_write = find_completed_write(batch_dir)
        staging_dir = previous_write or write_attempt(
            self.writer(df, f"{batch}{_BATCH_SEPARATOR}"), batch_dir
        )
        partition_dirs = self.partitions_in(staging_dir)
        RewriteCommitLog(self).finish()
        run_concurrently(
            self.spark,
            [
                partial(self.move_in, staging_dir / subdir, part)
                for part, subdir in partition_dirs.items()
            ],
        )
        self.spark.catalog.refreshTable(self.name)
        return previous_write is None

    def rewrite(self, partitions: Sequence[Partition] | None = None) -> TableRewrite:
        """Start a rewrite of the given partitions, or of the whole table if None."""
        return TableRewrite(self, partitions)

    def move_in(self, staging_dir: StorePath, partition: Partition) -> None:
        """Move staged files into a partition, registering it in the catalog if needed."""
        # In some catalogs, re-adding an existing partition resets it to its original location.
        if (
            partition
            and not self.spark.sql(
                f"SHOW PARTITIONS {self.name} {self.clause(partition)}"
            ).collect()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {self.clause(partition)}"
            )
        staging_dir.merge_into(self.location(partition))

    def writer(self, df: DataFrame, file_prefix: str = "") -> DataFrameWriter:
        """Return a writer that matches the table's schema and partitioning."""
        write_options = {
            "mapreduce.output.basename": f"{file_prefix}part",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        return (
            self.conform(df)
            .write.options(**write_options)
            .partitionBy(self.partition_columns)
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions in ``df``. Like a catalog listing, they are collected to the driver."""
        return [
            tuple(json.loads(key))
            for (key,) in df.select(self._partition_key()).distinct().collect()
        ]

    def partitions_in(self, output_dir: StorePath) -> dict[Partition, str]:
        """Map each partition that ``writer`` wrote under ``output_dir`` to its relative path."""
        if not self.partition_columns:
            return {(): ""}
        partition_dirs = {}
        for subdir in output_dir.glob("/".join(["*=*"] * len(self.partition_columns))):
            values = [segment.partition("=")[2] for segment in subdir.split("/")]
            partition_dirs[
                tuple(
                    None if value == _NULL_PARTITION else unquote(value)
                    for value in values
                )
            ] = subdir
        return partition_dirs

    def is_in(self, partitions: Sequence[Partition]) -> Column:
        """Return a predicate matching rows in the given partitions. Filtering on it enables partition pruning."""
        partitions_array = from_json(
            lit(json.dumps(partitions)), "array<array<string>>"
        )
        return array_contains(partitions_array, self._partition_values())

    def clause(self, partition: Partition) -> str:
        assignments = [
            f"{quoted(name)} = {_to_sql_literal(value)}"
            for name, value in zip(self.partition_columns, partition)
        ]
        return f"PARTITION ({', '.join(assignments)})" if assignments else ""

    def _partition_key(self) -> Column:
        return to_json(self._partition_values())

    def _partition_values(self) -> Column:
        # Empty strings are stored in the null partition.
        values = [
            nullif(named(name).cast("string"), lit(""))
            for name in self.partition_columns
        ]
        return array(*values).cast("array<string>")


class RewriteCommitLog:
    """Commit log for table rewrites. Each entry maps partitions to their new locations.

    The catalog updates one partition at a time. An entry is committed only after all its data is written,
    so if the catalog update is interrupted, the next writer rolls it forward.
    """

    def __init__(self, table: ParquetTable):
        self._table = table
        self.folder = table.home / _VERSIONS_DIR
        self.entries = Journal(self.folder / "switches")

    def finish(self) -> int:
        """Apply the latest commit to the catalog if it is still pending, and return the number of commits."""
        num_commits = len(self.entries)
        if (
            num_commits
            and not (
                applied_marker := self.folder / "switched" / str(num_commits - 1)
            ).exists()
        ):
            for partition, subdir in self.entries.get(num_commits - 1):
                self.move(tuple(partition), self.folder / subdir)
            applied_marker.touch()
            self._table.spark.catalog.refreshTable(self._table.name)
        return num_commits

    def move(self, partition: Partition, target_dir: StorePath) -> None:
        table = self._table
        location = _to_sql_literal(str(target_dir).rstrip("/"))
        target_dir.make_folder()
        if partition:
            table.spark.sql(
                f"ALTER TABLE {table.name} ADD IF NOT EXISTS {table.clause(partition)} LOCATION {location}"
            )
        table.spark.sql(
            f"ALTER TABLE {table.name} {table.clause(partition)} SET LOCATION {location}"
        )


class TableRewrite:
    """A copy-on-write table rewrite: writes a new version, then points the catalog at it.

    The table is unchanged until the commit, so a failure loses no data. Old versions remain on disk.
    """

    def __init__(
        self, table: ParquetTable, partitions: Sequence[Partition] | None = None
    ):
        self._table = table
        self._partitions = partitions
        self._switches = RewriteCommitLog(table)
        self._number = self._switches.finish()
        self.stored = self._read()
        self._state = self._file_digest()

    def slot(self, prefix: str) -> StorePath:
        """Return a hidden directory for intermediate results that retries of this rewrite must reuse."""
        return self._switches.folder / f"{prefix}-{self._number}"

    def commit(
        self, df: DataFrame, changed: DataFrame | None = None
    ) -> dict[Partition, OwnedFolder]:
        """Replace the ``stored`` rows with ``df`` and return the new partition directories.

        If ``changed`` (the deleted and inserted rows) is given, only its partitions are read and
        rewritten. Raises ``ConcurrentAppendError`` if the table was modified during the rewrite.
        """
        table = self._table
        affected_partitions = (
            self._partitions if changed is None else table.partitions_of(changed)
        )
        if affected_partitions is not None:
            df = df.filter(table.is_in(affected_partitions))
        version_dir = OwnedFolder.under(self._switches.folder)
        try:
            table.writer(df).parquet(str(version_dir))
            partition_dirs = (
                table.partitions_in(version_dir) if affected_partitions != [] else {}
            )
            for partition in (
                table.partitions_of(self.stored)
                if affected_partitions is None
                else affected_partitions
            ):
                partition_dirs.setdefault(partition, f"emptied-{len(partition_dirs)}")
            log_entry = [
                [list(partition), f"{version_dir.name}/{subdir}"]
                for partition, subdir in partition_dirs.items()
            ]
            if self._file_digest() != self._state:
                raise ConcurrentAppendError(
                    f"{table.name} changed during the rewrite; pause its writers and run again"
                )
        except Exception:
            version_dir.discard()
            raise
        if self._switches.entries.put(self._number, log_entry) != log_entry:
            version_dir.discard()
            raise ConcurrentAppendError(
                f"{table.name} was rewritten by another job meanwhile; run again"
            )
        self._switches.finish()
        return {
            partition: version_dir.inner(subdir)
            for partition, subdir in partition_dirs.items()
        }

    def _read(self) -> DataFrame:
        table = self._table
        return (
            table.read()
            if self._partitions is None
            else table.read().filter(table.is_in(self._partitions))
        )

    def _file_digest(self) -> int | None:
        """Hash the set of data file paths without collecting them to the driver or reading any data columns."""
        file_paths_df = self._read().select("_metadata.file_path").distinct()
        return file_paths_df.select(bit_xor(xxhash64("file_path"))).first()[0]
