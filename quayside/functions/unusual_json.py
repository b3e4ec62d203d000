"""Fallback parser for the rare JSON objects that Spark's parser would reject or reformat.

Spark rejects names over 50,000 characters and nesting over 1,000 levels, and within nested values
it writes characters above U+FFFF as escaped surrogate pairs. Only inputs that may hit these cases are sent
to a Python worker, which has no such limits.
"""

import json
import re
import sys
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    locate,
    octet_length,
    regexp_count,
)

_MAX_NAME_BYTES = 49_000
_MAX_NESTING_DEPTH = 990

_SCALAR = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = re.compile(rf"[ \t\n\r]*+(?:({_STRING}|{_SCALAR}|[][{{}}:,])|.+)", re.DOTALL)
# Matches a non-nested array or object, with "s" for each string and "v" for any other value.
_FLAT_CONTAINER = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")

_MEMBERS_TYPE = (
    "struct<names: array<string>, vals: array<string>, string_names: array<string>>"
)
_ARROW_MEMBERS_TYPE = pa.struct(
    dict.fromkeys(["names", "vals", "string_names"], pa.list_(pa.string()))
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_unusual(text: str) -> Column:
    """Cheaply check whether ``text`` needs the fallback parser. May return false positives."""
    size = octet_length(text)
    may_exceed_depth = (size > 2 * _MAX_NESTING_DEPTH) & (
        regexp_count(text, lit(r"[\[{]")) > _MAX_NESTING_DEPTH
    )
    may_be_nested = col(text).contains("[") | (locate("{", text, 2) > 0)
    may_be_reescaped = may_be_nested & col(text).rlike(
        r"[\x{10000}-\x{10FFFF}]|\\u[dD]"
    )
    return (size > _MAX_NAME_BYTES) | may_exceed_depth | may_be_reescaped


def parse_json_fallback(text: Column) -> Column:
    """Parse a single JSON object into ``struct(names, vals, string_names)``. Null inputs add negligible overhead."""

    @arrow_udf(_MEMBERS_TYPE)
    def parse(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), _ARROW_MEMBERS_TYPE)
        return pa.array(
            [_parse_members(text) if text else None for text in texts.to_pylist()],
            _ARROW_MEMBERS_TYPE,
        )

    return parse(text)


def _parse_members(text: str) -> tuple[list[str], list[str | None], list[str]] | None:
    """Parse a JSON object, or return None if invalid. Uses a stack instead of recursion, so depth is unlimited."""
    tokens = _TOKEN.findall(text.rstrip(" \t\n\r"))
    stack = [[]]
    separator_indices = []
    if not tokens or tokens[0] != "{" or "" in tokens:
        return None
    for index, token in enumerate(tokens):
        if token in "[{":
            stack.append([])
        stack[-1].append(
            token if token in "[]{}:," else "s" if token[0] == '"' else "v"
        )
        if len(stack) == 2 and token in "{,}":
            separator_indices.append(index)
        if token in "]}":
            if len(stack) == 1 or not _FLAT_CONTAINER.fullmatch("".join(stack.pop())):
                return None
            stack[-1].append("v")
    if stack != [["v"]]:
        return None
    spans = [
        (start, end) for start, end in pairwise(separator_indices) if end > start + 1
    ]
    members = {
        _decode_string(tokens[start + 1]): tokens[start + 3 : end]
        for start, end in spans
    }
    string_names = [name for name, value in members.items() if value[0][0] == '"']
    return (
        list(members),
        [_serialize_value(value) for value in members.values()],
        string_names,
    )


def _serialize_value(tokens: list[str]) -> str | None:
    if tokens[0][0] == '"':
        return _decode_string(tokens[0])
    return (
        None
        if tokens == ["null"]
        else "".join(
            _normalize_escapes(token) if token[0] == '"' else token for token in tokens
        )
    )


def _decode_string(token: str) -> str:
    return json.loads(token).encode(errors="replace").decode()


def _normalize_escapes(token: str) -> str:
    """Re-encode a JSON string with minimal escaping and uppercase hex digits to match Spark's output."""
    text = json.dumps(_decode_string(token), ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda escape: rf"\u{escape[1].upper()}" if escape[1] else escape[0],
        text,
    )
