"""Reconcile file claims against the target and dead-letter tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from quayside.functions.paths import stem
from quayside.operators.admission import (
    first_upload_per_key,
    get_polled_uploads,
    with_file_key,
)
from quayside.operators.json_records import with_json_string_field


def with_letter_source(letters: DataFrame) -> DataFrame:
    """Add ``source`` from each dead letter's ``table_row`` JSON, or null if it cannot be extracted."""
    return with_json_string_field(letters, "table_row", "source")


def select_file_keys(df: DataFrame) -> DataFrame:
    """Return the ``file_key`` of each row with a non-null source."""
    return df.filter("source IS NOT NULL").select(stem("source").alias("file_key"))


def count_keys_by_dataset(key: str, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct key with its row count in each dataset. Uses one shuffle and no join."""
    tagged_dfs = [
        df.select(key, lit(name).alias("place")) for name, df in datasets.items()
    ]
    counts = [count_if(col("place") == name).alias(name) for name in datasets]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(key).agg(*counts)


def reconcile_claims(
    claims: DataFrame, target_df: DataFrame, letters: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Classify each file as done, pending, lost (claimed, not written) or unclaimed (written, not claimed)."""
    datasets = {
        "claimed": claims,
        "loaded": select_file_keys(target_df),
        "dead": select_file_keys(with_letter_source(letters)),
        "uploads": with_file_key(get_polled_uploads(uploads)),
    }
    status = """
        CASE WHEN loaded + dead > 0 THEN IF(claimed, 'done', 'unclaimed') ELSE IF(claimed, 'lost', 'pending') END
    """
    counts = count_keys_by_dataset("file_key", datasets).withColumn(
        "claimed", col("claimed") > 0
    )
    return counts.withColumn("status", expr(status))


def preview_replay(claims: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each file name in the landing area, return the upload that would be ingested and the required trigger.

    ``admitted_by`` is ``next_poll`` for a new name, ``relaunch`` if its claim was released, and
    ``new_claim_dir`` if its claim is still held.
    """
    return (
        first_upload_per_key(get_polled_uploads(uploads), "size_bytes")
        .join(claims.select("file_key", "held"), "file_key", "left")
        .selectExpr(
            "file_key",
            "upload_id",
            "path AS file_path",
            "size_bytes",
            "CASE WHEN held THEN 'new_claim_dir' WHEN NOT held THEN 'relaunch' ELSE 'next_poll' END AS admitted_by",
        )
    )
