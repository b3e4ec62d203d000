"""Column expressions for file names, stems and glob matching."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring_index,
)

_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def file_name(path: Column | str) -> Column:
    """Return the part of ``path`` after its last slash."""
    return substring_index(path, "/", -1)


def stem(name: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def top_folder(path: Column | str) -> Column:
    """Return the part of ``path`` before its first slash, or an empty string if it has none."""
    return regexp_extract(path, r"\A([^/]*)/", 1)


def may_contain_matches(folder: Column | str, depth: int, glob: str) -> Column:
    """Check whether a folder at the given ``depth`` can contain paths matching ``glob``."""
    segments = glob.split("/")
    if any("**" in segment for segment in segments[:depth]):
        return lit(True)
    return matches_glob(folder, "/".join(segments[:depth])) & lit(len(segments) > depth)


def matches_glob(path: Column | str, glob: str) -> Column:
    """Check whether the full path matches: ``**`` matches anything; ``*`` and ``?`` match within one path segment."""
    pattern = "".join(
        _WILDCARDS.get(token) or re.escape(token)
        for token in re.findall(r"(?s)\*\*|.", glob)
    )
    return rlike(path, lit(rf"(?s)\A{pattern}\z"))
