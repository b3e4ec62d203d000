"""Exact deduplication with counting quotient filters.

Each partition counts its fingerprints in one filter per range of the fingerprint space, and the
filters are merged by range. A fingerprint with a count of one identifies a unique text. Only the
remaining texts are shuffled and compared byte by byte, so a hash collision adds work but never
causes a document to be dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    substring,
)

from quayside.llm.documents import (
    extract_doc_id,
    select_identity_and_text,
    keep_representatives,
    semi_join_documents,
)
from quayside.llm.quotient_filter import QuotientFilter
from quayside.llm.words import find_runs
from quayside.operators.skew import join_by_key_frequency, with_group_aggregates
from quayside.storage.scratch import ScratchSpace, materialize

MAX_FINGERPRINT_BITS = 60
FINGERPRINTS_PER_RANGE = 2**20
MIN_RANGE_BITS = 4

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 56
) -> DataFrame:
    """Find documents that are identical after collapsing each ASCII whitespace run to one space.

    Returns ``doc_id``, ``keep_id`` (the lowest id with that text), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text) for every row. Null texts are treated as empty, and null
    ids sort last. Fully duplicated rows each count towards ``group_size`` and get the same result.
    """
    digests = materialize(_compute_digests(documents))
    with ScratchSpace(documents.sparkSession) as scratch:
        duplicates = materialize(
            _find_verified_duplicates(
                documents, digests, fingerprint_bits, scratch
            ).distinct()
        )
    return (
        digests.join(duplicates, "identity", "left")
        .withColumn("leader", coalesce("leader", "identity"))
        .select(
            extract_doc_id("identity").alias("doc_id"),
            extract_doc_id("leader").alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (col("identity") == col("leader")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 56
) -> DataFrame:
    """Return one unmodified copy of each row that ``find_exact_duplicates`` marks as ``kept``."""
    with ScratchSpace(documents.sparkSession) as scratch:
        digests = scratch.store(_compute_digests(documents))
        return keep_representatives(
            documents,
            _find_verified_duplicates(documents, digests, fingerprint_bits, scratch),
        )


def _normalised_text() -> Column:
    return regexp_replace("text", _IRREGULAR_WHITESPACE, " ")


def _compute_digests(documents: DataFrame) -> DataFrame:
    return select_identity_and_text(documents).select(
        "identity", sha2(_normalised_text(), 256).alias("text_sha256")
    )


def _find_verified_duplicates(
    documents: DataFrame,
    digests: DataFrame,
    fingerprint_bits: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``identity``, ``leader`` and ``group_size`` for each row whose normalised text is not unique."""
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be from 1 to {MAX_FINGERPRINT_BITS}")
    digest_prefix = conv(
        substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    fingerprints = digests.select(
        "identity",
        shiftright(digest_prefix, MAX_FINGERPRINT_BITS - fingerprint_bits).alias(
            "fingerprint"
        ),
    )
    row_count = digests.count()
    duplicate_fingerprints = scratch.store(
        _find_duplicate_fingerprints(fingerprints, fingerprint_bits, row_count)
    )
    matched = join_by_key_frequency(
        fingerprints,
        duplicate_fingerprints,
        "fingerprint",
        "n_rows",
        row_count,
        spread_by="identity",
    )
    candidates = select_identity_and_text(
        semi_join_documents(
            documents, scratch.store(matched.select("identity").distinct())
        )
    )
    groups = with_group_aggregates(
        scratch.store(candidates.withColumn("text", _normalised_text())),
        ["text"],
        F.min("identity").alias("leader"),
        count("*").alias("group_size"),
        spread_by="identity",
    )
    return groups.filter("group_size > 1").drop("text")


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, fingerprint_bits: int, row_count: int
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once in the merged filters, with its count as ``n_rows``."""
    range_bits = min(
        fingerprint_bits - 1,
        max(MIN_RANGE_BITS, (row_count // FINGERPRINTS_PER_RANGE).bit_length()),
    )
    filter_bits = fingerprint_bits - range_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fingerprints = [batch["fingerprint"].to_numpy() for batch in batches]
        values, counts = np.unique(
            np.concatenate([np.zeros(0, np.int64), *batch_fingerprints]),
            return_counts=True,
        )
        filters = {}
        for start, length in zip(*find_runs(values >> filter_bits), strict=True):
            prefixes, suffixes = np.divmod(
                values[start : start + length], 1 << filter_bits
            )
            filters[int(prefixes[0])] = QuotientFilter.build(
                suffixes, counts[start : start + length], filter_bits
            ).to_bytes()
        if filters:
            yield pa.record_batch(
                {"prefix": list(filters), "filter": list(filters.values())}
            )

    def merge_filters(group: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            [QuotientFilter.from_bytes(data) for data in group["filter"].to_pylist()]
        )
        values, counts = merged.entries()
        values += group["prefix"][0].as_py() << filter_bits
        return pa.table(
            {"fingerprint": values[counts > 1], "n_rows": counts[counts > 1]}
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "prefix long, filter binary"
    )
    return filters.groupBy("prefix").applyInArrow(
        merge_filters, "fingerprint long, n_rows long"
    )
