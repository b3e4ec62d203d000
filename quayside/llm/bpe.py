"""Distributed byte-level BPE encoding, using a tree merge, and decoding.

A long text is recursively bisected at its middle character, and Spark encodes the leaves in
parallel. Sibling encodings are then merged bottom-up. Tokens near a split boundary may be wrong, so
a window around the boundary is re-encoded, doubling in size until its prefix matches the left
encoding and its suffix matches the right encoding.

The result is exact. A token sequence is the BPE encoding of its text if every adjacent pair is the
encoding of its own text. After the splice, every adjacent pair comes from one of three correct
encodings, far enough from its boundaries that they do not affect the pre-tokenizer regex.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from quayside.llm.byte_codec import ByteCodec, to_list_array
from quayside.llm.documents import (
    IDENTITY_TYPE,
    extract_doc_id,
    select_identity_and_text,
)
from quayside.llm.tokenizer_files import read_tokenizer_file
from quayside.llm.words import balanced_slices, map_texts, split_text_batches

_MAX_IDS_PER_BATCH = 2**20


def encode(
    documents: DataFrame, tokenizer_file: str, leaf_chars: int = 16_384
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching the tokenizers library's output for the full text.

    No special tokens are added, but any that appear literally in a text are mapped to their ids. Texts of
    up to ``leaf_chars`` characters are single leaves and need no shuffle. Null and empty texts yield no ids.
    Each input row yields one output row, even if it is a duplicate or its id is null; other columns are ignored.
    """
    codec = ByteCodec(read_tokenizer_file(documents.sparkSession, tokenizer_file))
    return _encode(
        documents, codec, leaf_chars, "ids array<int>", lambda ids: {"ids": ids}
    )


def round_trip(
    documents: DataFrame, tokenizer_file: str, leaf_chars: int = 16_384
) -> DataFrame:
    """Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task instead of two."""
    codec = ByteCodec(read_tokenizer_file(documents.sparkSession, tokenizer_file))
    schema = "ids array<int>, text string"
    return _encode(
        documents,
        codec,
        leaf_chars,
        schema,
        lambda ids: {"ids": ids, "text": codec.decode(ids)},
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``text`` column by decoding the ``ids`` column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = ByteCodec(read_tokenizer_file(encoded.sparkSession, tokenizer_file))

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        slices = balanced_slices(
            ids.value_lengths().fill_null(0).to_numpy(), _MAX_IDS_PER_BATCH
        )
        return pa.concat_arrays([codec.decode(ids[row_slice]) for row_slice in slices])

    return encoded.withColumn("text", decode_ids("ids"))


def merge_encodings(codec: ByteCodec, encodings: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the encodings of consecutive text segments into the encoding of the full text."""
    if len(encodings) == 1:
        return encodings[0]
    middle = len(encodings) // 2
    return _merge_pair(
        codec,
        merge_encodings(codec, encodings[:middle]),
        merge_encodings(codec, encodings[middle:]),
    )


def _encode(
    documents: DataFrame,
    codec: ByteCodec,
    leaf_chars: int,
    schema: str,
    build_columns: Callable[[pa.Array], dict],
) -> DataFrame:
    """Return ``doc_id`` and the ``schema`` columns that ``build_columns`` derives from each document's token ids."""

    def encode_in_batches(
        encode_func: Callable[[pa.Array], pa.Array], rows: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        batches = (
            build_columns(encode_func(rows[batch]))
            for batch in balanced_slices(sizes.to_numpy(), _MAX_IDS_PER_BATCH)
        )
        return pa.concat_arrays(
            [pa.record_batch(batch).to_struct_array() for batch in batches]
        )

    def merge_trees(trees: pa.Array) -> pa.Array:
        return to_list_array(
            [
                merge_encodings(codec, [leaf.values.to_numpy() for leaf in tree.values])
                for tree in trees
            ]
        )

    @arrow_udf(schema)
    def encode_texts(texts: pa.Array) -> pa.Array:
        return encode_in_batches(codec.encode, texts, pc.binary_length(texts))

    @arrow_udf(schema)
    def merge_leaves(trees: pa.Array, sizes: pa.Array) -> pa.Array:
        return encode_in_batches(merge_trees, trees, sizes)

    rows = select_identity_and_text(documents)
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    # The first groupBy distributes a text's leaves across tasks and ensures duplicate rows are encoded only once.
    long_encoded = (
        _split_into_leaves(rows.filter(is_long), leaf_chars)
        .groupBy("identity", "leaf", "text")
        .agg(count("*").alias("copies"))
        .withColumn("ids", map_texts(col("text"), codec.encode, "array<int>"))
        .groupBy("identity", "copies")
        .agg(
            sort_array(collect_list(struct("leaf", "ids"))).alias("tree"),
            F.sum(size("ids")).alias("size"),
        )
        .select("identity", "copies", merge_leaves("tree.ids", "size").alias("result"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    short_encoded = rows.filter(~is_long).select(
        "identity", encode_texts("text").alias("result")
    )
    return short_encoded.union(long_encoded.select(short_encoded.columns)).select(
        extract_doc_id("identity").alias("doc_id"), "result.*"
    )


def _merge_pair(codec: ByteCodec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Every token is at least one byte, so this many tokens extend past the context that a split can affect.
    n_overlap = codec.context_bytes + 1
    left_width = right_width = 2 * n_overlap
    while True:
        start = max(0, len(left) - left_width)
        stop = min(len(right), right_width)
        while start > 0 and not codec.opens_character[left[start]]:
            start -= 1
        while stop < len(right) and not codec.opens_character[right[stop]]:
            stop += 1
        window = codec.encode_one(
            codec.spell(np.concatenate([left[start:], right[:stop]])).decode()
        )
        left_matches = start == 0 or np.array_equal(
            window[:n_overlap], left[start : start + n_overlap]
        )
        right_matches = stop == len(right) or np.array_equal(
            window[-n_overlap:], right[stop - n_overlap : stop]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[stop:]])
        left_width *= 1 if left_matches else 2
        right_width *= 1 if right_matches else 2


def _split_into_leaves(documents: DataFrame, leaf_chars: int) -> DataFrame:
    def bisect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            leaves = pa.array(
                [_bisect_text(text, leaf_chars) for text in batch["text"].to_pylist()],
                pa.list_(pa.string()),
            )
            yield pa.record_batch({"identity": batch["identity"], "halves": leaves})

    bisected = documents.mapInArrow(
        bisect_batches, f"identity {IDENTITY_TYPE}, halves array<string>"
    )
    return bisected.select("identity", posexplode("halves").alias("leaf", "text"))


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )
