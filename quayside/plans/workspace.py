"""An isolated workspace for the tables, claims and job state of a single plan run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quayside.audits.claims import select_file_keys
from quayside.options import IngestOptions, InputFormat
from quayside.plans.dataset import TARGET_SCHEMA
from quayside.sinks.dead_letters import DEAD_LETTER_SCHEMA, with_parsed_source
from quayside.sinks.failsafe import FailSafeSink
from quayside.sinks.tables import ParquetTable, ensure_table
from quayside.storage.claims import ClaimLedger
from quayside.storage.progress import JobState
from quayside.storage.scratch import create_scratch_folder

TARGET_TABLE = "target"
DEAD_LETTER_TABLE = "dead_letters"
INITIAL_BATCH = "initial"


class Workspace:
    """A new folder under ``spark.checkpoint.dir``, and a catalog database whose tables lie in it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_scratch_folder(spark)
        spark.sql(
            f"CREATE DATABASE {self._folder.name} LOCATION :path",
            args={"path": self.path("tables")},
        )

    def path(self, name: str) -> str:
        return str(self._folder / name)

    def table_name(self, name: str) -> str:
        return f"{self._folder.name}.{name}"

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self.table_name(name))

    def create_table(
        self,
        name: str,
        schema: StructType | str,
        initial_df: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Create a table and write ``initial_df``, if provided, as its ``INITIAL_BATCH``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = ensure_table(self.spark, self.table_name(name), schema, partition_by)
        if initial_df is not None:
            table.append(initial_df, INITIAL_BATCH)
        return table

    def create_target(self, initial_df: DataFrame | None = None) -> ParquetTable:
        return self.create_table(TARGET_TABLE, TARGET_SCHEMA, initial_df)

    def create_dead_letters(self, initial_df: DataFrame | None = None) -> ParquetTable:
        return self.create_table(DEAD_LETTER_TABLE, DEAD_LETTER_SCHEMA, initial_df)

    def ledger(self) -> ClaimLedger:
        return ClaimLedger(self.spark, self.path("claims"))

    def state(self, job_name: str) -> JobState:
        return JobState(self.spark, self.path(f"state/{job_name}"), job_name)

    def options(self, input_path: str, **overrides) -> IngestOptions:
        """Build options for ingesting an upload log into this workspace, applying any ``overrides``."""
        defaults = {
            "claim_dir": self.path("claims"),
            "target_table": self.table_name(TARGET_TABLE),
            "dead_letter_table": self.table_name(DEAD_LETTER_TABLE),
            "input_format": InputFormat.UPLOADS,
        }
        return IngestOptions(input_path, **{**defaults, **overrides})


def union_outcomes(loaded_df: DataFrame, dead_letters_df: DataFrame) -> DataFrame:
    """Union target rows and dead letters, labeling each row with an ``outcome`` column."""
    return loaded_df.select(lit("loaded").alias("outcome"), "*").unionByName(
        dead_letters_df.withColumn("outcome", lit("dead")), allowMissingColumns=True
    )


def read_outcomes(sink: FailSafeSink) -> DataFrame:
    """Read the sink's current target and dead-letter rows, each with its source file."""
    return union_outcomes(
        sink.target.read(), with_parsed_source(sink.dead_letters.read())
    )


def read_file_keys(sink: FailSafeSink) -> dict[str, DataFrame]:
    """Read the ``file_key`` of each current target and dead-letter row in the sink, keyed by outcome."""
    return {
        "loaded": select_file_keys(sink.target.read()),
        "dead": select_file_keys(with_parsed_source(sink.dead_letters.read())),
    }
