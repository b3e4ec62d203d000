"""Counting tokens without keeping them.

Texts reach an Arrow function that returns only lengths. Long texts are split where no token can
span the cut, and the pieces are encoded in batches of about equal bytes, so the encoder's memory
depends on neither the number nor the length of the texts.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm.documents import texts
from quayside.llm.tokenizer_files import load_tokenizer, read_tokenizer_file
from quayside.llm.words import balanced_slices, map_texts

# SentencePiece writes a space as this mark, and reads the mark as a space.
_SPACE_MARK = "▁"
_SINGLE_SPACE = re.compile(rf"(?<=[^\s{_SPACE_MARK}]) (?=[^\s{_SPACE_MARK}])")
_PROBE_TEXT = "It's 10.5 o'clock , naïve 世 界 ; of the  end\n of it ?! a b"


class _Encoder(ABC):
    """Travels to the executors as the file's bytes, and is loaded there on first use."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __getstate__(self) -> dict[str, bytes]:
        return {"content": self.content}

    @abstractmethod
    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece."""

    @abstractmethod
    def spellings(self) -> list[str]:
        """Every token's text."""


class _SentencePieceEncoder(_Encoder):
    @cached_property
    def model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self.model.encode(pieces, num_threads=1)

    def spellings(self) -> list[str]:
        return [
            piece.replace(_SPACE_MARK, " ")
            for piece in self.model.id_to_piece(list(range(len(self.model))))
        ]


class _JsonEncoder(_Encoder):
    @cached_property
    def model(self) -> Tokenizer:
        return load_tokenizer(self.content)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.model.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    def spellings(self) -> list[str]:
        tokens = [[token] for token in range(self.model.get_vocab_size())]
        return self.model.decode_batch(tokens, skip_special_tokens=False)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    piece_chars: int = 4096,
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or end tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a tokenizers ``.json``. A text is cut at the
    first lone space after each ``piece_chars`` characters; a stretch without one stays whole, and so
    do all texts if the tokenizer can join words. Null and empty texts have no bytes and no tokens.
    Each row is counted by itself, whatever its id or other columns.
    """
    kind = _SentencePieceEncoder if tokenizer_file.endswith(".model") else _JsonEncoder
    encoder = kind(read_tokenizer_file(documents.sparkSession, tokenizer_file))
    gap = _detect_split_gap(encoder)

    def count(batch: pa.Array) -> pa.Array:
        split = [
            [text] if gap is None else list(_split_text(text, piece_chars, gap))
            for text in batch.to_pylist()
        ]
        pieces = [piece for of_text in split for piece in of_text]
        lengths = np.zeros(len(pieces), np.int64)
        for rows in balanced_slices(
            np.array([len(piece.encode()) for piece in pieces]), batch_bytes
        ):
            lengths[rows] = [len(ids) for ids in encoder.encode(pieces[rows])]
        return pa.array(np.add.reduceat(lengths, np.cumsum([0, *map(len, split[:-1])])))

    return texts(documents).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        map_texts(col("text"), count, "long").alias("n_tokens"),
    )


def _detect_split_gap(encoder: _Encoder) -> int | None:
    """How to cut at a lone space: 1 to drop it, as the encoder adds its own, 0 to keep it, None not to cut."""
    if any(re.search(r"\S ", spelling) for spelling in encoder.spellings()):
        return None
    (whole,) = encoder.encode([_PROBE_TEXT])
    for gap in (0, 1):
        if [
            token
            for ids in encoder.encode(list(_split_text(_PROBE_TEXT, 1, gap)))
            for token in ids
        ] == whole:
            return gap
    return None


def _split_text(text: str, piece_chars: int, gap: int) -> Iterator[str]:
    start = 0
    while cut := _SINGLE_SPACE.search(text, start + piece_chars):
        yield text[start : cut.start()]
        start = cut.start() + gap
    yield text[start:]
