"""Roll back bad loads before a replay, using the source file name recorded on each row."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from quayside.audits.claims import with_letter_source
from quayside.functions.paths import stem
from quayside.operators.skew import join_lookup_by_size
from quayside.sinks.tables import ParquetTable
from quayside.storage.scratch import materialize


def retract_files(
    files: DataFrame, target: ParquetTable, dead_letters: ParquetTable
) -> None:
    """Delete from both tables every row whose source matches a ``file_key`` in ``files``.

    Partitions with no matching rows are untouched, and rows with an unknown source are retained.
    Idempotent: a rerun after a failure completes the remaining work and is a no-op for finished tables.
    """
    file_keys = materialize(
        files.select("file_key", lit(True).alias("retracted")).distinct()
    )
    _retract_from_table(file_keys, target, lambda df: df)
    _retract_from_table(file_keys, dead_letters, with_letter_source)


def _retract_from_table(
    file_keys: DataFrame,
    table: ParquetTable,
    with_source: Callable[[DataFrame], DataFrame],
) -> None:
    rewrite = table.rewrite()
    keyed_df = with_source(rewrite.stored.select("*", struct("*").alias("stored_row")))
    keyed_df = keyed_df.select("stored_row", stem("source").alias("file_key"))
    flagged_df = join_lookup_by_size(
        keyed_df, file_keys, ["file_key"], spread_by="to_json(stored_row)"
    )
    retained_df, deleted_df = (
        flagged_df.filter(f"retracted IS {null_check}").select("stored_row.*")
        for null_check in ("NULL", "NOT NULL")
    )
    rewrite.commit(retained_df, changed=deleted_df)
