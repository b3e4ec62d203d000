"""Helpers for identifying, filtering and sampling the documents in a corpus."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.storage.scratch import ScratchSpace, materialize

IDENTITY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

# An identity takes about 100 bytes in a broadcast table.
MAX_BROADCAST_IDENTITIES = 500_000
MAX_LABELS = 128


def clean_text_column(documents: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(documents["text"], lit("")))


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the cleaned ``text``."""
    return documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        clean_text_column(documents).alias("text"),
    )


def identity_column(documents: DataFrame) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids. Sorts by ``doc_id``, nulls last."""
    doc_id = documents["doc_id"].cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("doc_id"),
        xxhash64(coalesce(documents["text"], lit(""))).alias("text_hash"),
    )


def select_identity_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        identity_column(documents).alias("identity"),
        clean_text_column(documents).alias("text"),
    )


def extract_doc_id(identity: str) -> Column:
    return when(~col(f"{identity}.unnamed"), col(f"{identity}.doc_id"))


def semi_join_documents(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return documents whose key is in the ``identity`` column of a materialized table."""
    return _join_on_identity(documents, identities, "left_semi")


def anti_join_documents(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return documents whose key is not in the ``identity`` column of a materialized table."""
    return _join_on_identity(documents, identities, "left_anti")


def _join_on_identity(
    documents: DataFrame, identities: DataFrame, how: str
) -> DataFrame:
    """Join on identity, broadcasting the keys if their count is small enough, to avoid shuffling the texts."""
    join_keys = identities.select("identity")
    if join_keys.count() <= MAX_BROADCAST_IDENTITIES:
        join_keys = broadcast(join_keys)
    return documents.join(
        join_keys, identity_column(documents) == join_keys["identity"], how
    )


def keep_representatives(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate to one row per group, given the ``identity`` and ``leader`` of every group member."""
    duplicate_keys = materialize(
        members.groupBy("identity")
        .agg(
            F.count("*").alias("n_rows"), expr("any(identity = leader)").alias("leads")
        )
        .where("n_rows > 1 OR NOT leads")
    )
    unique_rows = anti_join_documents(documents, duplicate_keys)
    duplicate_leader_keys = duplicate_keys.where("leads")
    if duplicate_leader_keys.isEmpty():
        return unique_rows
    leader_rows = semi_join_documents(documents, duplicate_leader_keys)
    keyed_rows = leader_rows.select(
        identity_column(leader_rows).alias("identity"), struct("*").alias("row")
    )
    return unique_rows.union(
        keyed_rows.groupBy("identity")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Deterministically sample whole documents within both limits, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` must have ``doc_id`` and an integer ``label``. Rows with a null in either are ignored, and
    if a document has multiple labels the highest is used. A ``balanced`` sample has roughly the same
    number of documents per label, provided enough are available.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).dropna()
    sizes = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        identity_column(documents).alias("identity"),
        coalesce(octet_length(documents["text"]), lit(0)).alias("n_bytes"),
    )
    labelled = (
        sizes.join(valid_labels, "doc_id")
        .groupBy("doc_id", "identity", "n_bytes")
        .agg(F.max("label").alias("label"))
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        candidates = _sample_by_hash(scratch.store(labelled), max_documents, balanced)
    selected_rows, remaining_bytes = [], max_bytes
    for row in candidates:
        if row.n_bytes <= remaining_bytes:
            remaining_bytes -= row.n_bytes
            selected_rows.append(row.asDict(recursive=True))
    selected_table = pa.Table.from_pylist(
        selected_rows, to_arrow_schema(labelled.select("identity", "label").schema)
    )
    selected_labels = documents.sparkSession.createDataFrame(selected_table)
    sample = (
        select_identity_and_text(documents)
        .join(broadcast(selected_labels), "identity")
        .dropDuplicates()
    )
    return sample.select(extract_doc_id("identity").alias("doc_id"), "text", "label")


def _sample_by_hash(labelled: DataFrame, count: int, balanced: bool) -> list[Row]:
    """Collect the first ``count`` rows by approximate hash rank, computed within each label if ``balanced``."""
    label_counts = dict(
        labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there may be at most {MAX_LABELS} different labels")
    label_count_exprs = [
        when(col("label") == label, size)
        for label, size in label_counts.items()
        if balanced
    ]
    approx_rank = (xxhash64("identity") / 2.0**64 + 0.5) * coalesce(
        *label_count_exprs, lit(sum(label_counts.values()))
    )
    # Filter first; otherwise every task would send its own top ``count`` rows.
    return (
        labelled.where(approx_rank < 2 * count + 100)
        .orderBy(approx_rank, "identity")
        .limit(count)
        .collect()
    )
