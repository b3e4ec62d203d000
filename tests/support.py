"""Test helpers for building inputs, reading datasets and comparing rows."""

import itertools
import os
import re
from collections import Counter, namedtuple
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.parquet import read_parquet_stream
from tests.awkward import TABLE_COLUMNS, build_arrow_table, at, write_table


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples with timezone-aware timestamps."""
    return arrow_to_tuples(df.toArrow())


@cache
def load_tables(data_dir: str) -> SimpleNamespace:
    tables = {}
    for name, columns in TABLE_COLUMNS.items():
        row_type = namedtuple(name, columns)
        tables[name] = [
            row_type(*values)
            for values in arrow_to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
        ]
    return SimpleNamespace(**tables)


def assert_same_rows(actual, expected) -> None:
    """Compare rows as multisets: order is ignored, but duplicate counts must match."""

    def to_hashable(value):
        if isinstance(value, dict):
            return to_hashable(list(value.items()))
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    def count_occurrences(rows):
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return Counter(map(to_hashable, rows))

    actual = count_occurrences(actual)
    expected = count_occurrences(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"- Exchange ", get_physical_plan(df)))


def create_dataframe(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of the named dataset table."""
    return spark.createDataFrame(build_arrow_table(table, rows))


def make_envelope_rows(arrivals) -> list[tuple]:
    """Build envelopes from ``(payload, source, second)`` tuples, with IDs from 1 and no delivery delay."""
    row_type = namedtuple("envelopes", TABLE_COLUMNS["envelopes"])
    return [
        row_type(envelope_id, "feed", source, payload, at(second), at(second))
        for envelope_id, (payload, source, second) in enumerate(arrivals, start=1)
    ]


class ParquetLog:
    """An append-only Parquet directory; each ``add`` call writes one file."""

    def __init__(self, directory: Path, table: str):
        directory.mkdir(parents=True)
        self.path = str(directory)
        self._table = table
        self._numbers = itertools.count(1)

    def add(self, rows) -> None:
        file_number = next(self._numbers)
        write_table(Path(self.path) / f"{file_number}.parquet", self._table, rows)
        # The streaming file source processes files in modification time order.
        os.utime(
            Path(self.path) / f"{file_number}.parquet",
            (at(file_number).timestamp(),) * 2,
        )

    def upload(self, *uploads) -> None:
        """Add uploads given as ``(path, second, content)``."""
        self.add(
            [
                (next(self._numbers), path, at(second), content)
                for path, second, content in uploads
            ]
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(
            spark, self.path, create_dataframe(spark, self._table, []).schema
        )


def list_files(directory) -> set[Path]:
    return {
        path
        for path in Path(str(directory).removeprefix("file:")).rglob("*")
        if path.is_file()
    }
