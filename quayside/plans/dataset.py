"""Readers for the dataset directory used by plans, and the target table schema."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import StructType

from quayside.sinks.tables import build_string_schema
from quayside.sources.parquet import read_parquet_stream, repartition_scan
from quayside.storage.claims import claims_from_locks

VALUE_COLUMNS = ("first", "second", "third")
TARGET_SCHEMA = build_string_schema(["source", *VALUE_COLUMNS])
LIVE_CLAIM_DIR = "main"

# JSON fields that differ between two exports of the same record.
VOLATILE_FIELDS = ("sent_at", "source")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it for expensive per-row work, such as parsing."""
    return repartition_scan(read(spark, data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, in delivery order."""
    return read_parquet_stream(
        spark, table_path(data_dir, name), read(spark, data_dir, name).schema
    )


def bucket_by_time(
    df: DataFrame, time_col: Column | str, num_buckets: int = 2
) -> Column:
    """Return an index that splits ``df`` into time-ordered buckets of similar size. Equal timestamps share a bucket."""
    epoch_seconds = unix_seconds(time_col)
    bounds = df.select(epoch_seconds.alias("second")).approxQuantile(
        "second", [i / num_buckets for i in range(1, num_buckets)], 0.01
    )
    return sum(((epoch_seconds > bound).cast("int") for bound in bounds), lit(0))


def read_live_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live job's held and released locks as claims."""
    return claims_from_locks(read(spark, data_dir, "file_claims")).filter(
        col("claim_dir") == LIVE_CLAIM_DIR
    )


def read_table_schemas(spark: SparkSession, data_dir: str) -> dict[str, StructType]:
    """Load the existing target schemas, keyed by table name, from a config table with one row per column."""
    columns = defaultdict(dict)
    required = defaultdict(set)
    for row in sorted(
        read(spark, data_dir, "table_schemas").collect(), key=lambda row: row.column_no
    ):
        # Column names are case-insensitive.
        name = columns[row.table_name].setdefault(
            row.column_name.lower(), row.column_name
        )
        if row.column_mode == "REQUIRED":
            required[row.table_name].add(name)
    return {
        table: build_string_schema(names.values(), required[table])
        for table, names in columns.items()
    }
