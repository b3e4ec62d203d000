"""Encode and decode Arrow batches using a byte-level BPE tokenizer file."""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from quayside.llm.tokenizer_files import load_tokenizer
from quayside.llm.words import concat_value_bytes, lengths_to_offsets

# Pre-tokenizer regex that byte-level tokenizers use to split text before applying merges.
_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# The regex inspects at most four characters on either side of a split boundary.
_PATTERN_CONTEXT_BYTES = 16

# Recently added Unicode characters, where the two libraries may disagree on what counts as a letter.
_UNSTABLE_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_LAST_LATIN = "\u024f"
_MAX_FAST_PATH_CHARS = 2**16


class ByteCodec:
    """BPE codec that matches the tokenizers library's output but encodes with tiktoken, which is several times faster.

    tokenizers merges only the pairs in its merge list, whereas tiktoken merges any pair that forms a token.
    They agree if token ids follow merge order and each merged token encodes to itself. The codec validates
    this and falls back to tokenizers if the check fails or a text is unsuitable for the fast path.
    """

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        tokenizer = load_tokenizer(content)
        if not _is_lossless(config):
            raise ValueError(
                "expected a byte-level BPE tokenizer that neither normalises text nor adds spaces"
            )
        self._content = content
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._merges_by_rank = _merges_by_rank(config["model"], tokenizer)
        bytes_by_id = _spellings(config["model"]["vocab"], self._added)
        self._spellings = pa.array(bytes_by_id, pa.large_binary())
        self._sizes = np.array(
            [len(token_bytes) for token_bytes in bytes_by_id], np.int32
        )
        self.opens_character = np.array(
            [
                not token_bytes or token_bytes[0] & 0xC0 != 0x80
                for token_bytes in bytes_by_id
            ]
        )
        self.context_bytes = (
            max((len(token.encode()) for token in self._added), default=0)
            + _PATTERN_CONTEXT_BYTES
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._content)

    @cached_property
    def _fast(self) -> Encoding:
        indexed_tokens = enumerate(self._spellings.to_numpy(zero_copy_only=False))
        added_ids = set(self._added.values())
        ranks = {
            token_bytes: token_id
            for token_id, token_bytes in indexed_tokens
            if token_bytes and token_id not in added_ids
        }
        return Encoding(
            "byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        has_unstable_chars = pc.match_substring_regex(texts, _UNSTABLE_CHAR_PATTERN)
        return to_list_array(
            [*map(self._encode, texts.to_pylist(), has_unstable_chars.to_pylist())]
        )

    def encode_one(self, text: str) -> np.ndarray:
        return self._encode(text, is_unsettled=max(text, default="") > _LAST_LATIN)

    def _encode(self, text: str, is_unsettled: bool) -> np.ndarray:
        needs_fallback = (
            is_unsettled
            or len(text) > _MAX_FAST_PATH_CHARS
            or any(token in text for token in self._added)
        )
        if self._merges_by_rank and not needs_fallback:
            return self._fast.encode_to_numpy(text).view(np.int32)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def spell(self, ids: np.ndarray) -> bytes:
        return concat_value_bytes(self._spellings.take(ids)).tobytes()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode token id lists, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._sizes))
        token_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        token_offsets -= np.searchsorted(np.flatnonzero(~is_valid), token_offsets)
        flat_ids = flat_ids[is_valid]
        data = self.spell(flat_ids)
        byte_offsets = lengths_to_offsets(self._sizes[flat_ids])[token_offsets].tolist()
        return pa.array(
            [
                data[start:stop].decode(errors="replace")
                for start, stop in pairwise(byte_offsets)
            ],
            pa.string(),
        )


def to_list_array(encodings: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(ids) for ids in encodings]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(encodings))


def _spellings(vocabulary: dict[str, int], added_tokens: dict[str, int]) -> list[bytes]:
    """Return the bytes of each token id. Tokenizer files map unprintable bytes to characters starting at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable)), 0x100)
    )
    bytes_by_id = {token_id: token.encode() for token, token_id in added_tokens.items()}
    for token in vocabulary.keys() - added_tokens.keys():
        bytes_by_id[vocabulary[token]] = token.translate(unicode_to_byte).encode(
            "latin-1"
        )
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _merges_by_rank(model: dict, tokenizer: Tokenizer) -> bool:
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    added_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    multibyte_tokens = sorted(
        (token for token in model["vocab"].keys() - added_tokens if len(token) > 1),
        key=model["vocab"].get,
    )
    tokenize = tokenizer.model.tokenize
    return merged_tokens == multibyte_tokens and all(
        len(tokenize(token)) == 1 for token in merged_tokens
    )


def _is_lossless(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
