"""Tests for BPE encoding and token counts against the reference tokenizer libraries run on unsplit texts."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import bpe, token_counts
from quayside.llm.byte_codec import ByteCodec
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import documents, build_edge_case_rows
from tests.support import assert_same_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

# Synthetic fragments chosen to cover every edge case of the pre-tokenizer split pattern.
FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        " ",
        "\u0085",
        " ",
        "　",
        "\x1c",
        "\x00",
        "▁",
        " ▁",
    ),
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "l",
        "s",
        "a",
        "the",
        " the",
        "ing",
        "é",
        "世界",
        "Ж",
        "\U0001f600",
        "́",
        "—",
    ),
    *(
        "0",
        "12",
        ".",
        "!",
        "=",
        "-",
        "<|endoftext|>",
        "<|",
        "|>",
        "<s>",
        "a" * 150,
        " " * 90,
        "=" * 333,
        "世" * 70,
    ),
)
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=200).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTES))


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(Path(resolve_tokenizer_path(BYTES)).read_bytes())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return build_edge_case_rows() + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(300))))
        for doc_id in range(100, 200)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(tricky_texts | st.text(), min_size=1, max_size=5))
def test_batch_encoding_matches_reference(codec, library, texts):
    ids = codec.encode(pa.array(["cut off", *texts])[1:])
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_pretokenization_matches_reference_across_unicode(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 37),
    ]
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)} \n{chr(code_point)}"
        for code_point in code_points
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch_fast(texts)
    ]


def test_merged_encodings_match_reference_for_any_split(codec, library, rows):
    rng = random.Random(5)
    for text in [text for _, text in rows if text] * 3:
        split_offsets = sorted(rng.choices(range(len(text)), k=rng.randrange(1, 9)))
        encodings = [
            codec.encode_one(text[start:stop])
            for start, stop in pairwise([0, *split_offsets, len(text)])
        ]
        assert (
            bpe.merge_encodings(codec, encodings).tolist() == library.encode(text).ids
        )


@pytest.mark.parametrize("leaf_chars", [301, 16_384])
def test_encode_decode_round_trip(spark, library, rows, leaf_chars):
    path = resolve_tokenizer_path(BYTES)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        bpe.decode(
            bpe.encode(documents(spark, rows), path, leaf_chars), f"file://{path}"
        ),
        expected,
    )


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(6)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=20) for _ in range(200)]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    expected += [(None, ""), ([], ""), ([None, 64, -1], "a")]
    encoded_df = spark.createDataFrame(
        [(ids, "replaced") for ids, _ in expected], "ids array<int>, text string"
    )
    assert_same_rows(bpe.decode(encoded_df, resolve_tokenizer_path(BYTES)), expected)


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), resolve_tokenizer_path(WORDS))


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, rows, name):
    path = resolve_tokenizer_path(name)
    if name == PIECES:
        encodings = SentencePieceProcessor(model_file=path).encode(
            [text or "" for _, text in rows]
        )
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encodings)
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), path, piece_chars=1, batch_bytes=5000),
        expected,
    )


def test_detects_split_gap_for_both_tokenizer_formats():
    sentencepiece_model, json_model = (
        Path(resolve_tokenizer_path(name)).read_bytes() for name in (PIECES, BYTES)
    )
    assert (
        token_counts._detect_split_gap(
            token_counts._SentencePieceEncoder(sentencepiece_model)
        )
        == 1
    )
    assert token_counts._detect_split_gap(token_counts._JsonEncoder(json_model)) == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(documents(spark, []), resolve_tokenizer_path(BYTES)).collect() == []
    )
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(PIECES)).collect()
        == []
    )
