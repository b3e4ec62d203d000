"""Line handling for binary file content. LF, CR and CRLF each end a line; a trailing newline adds no extra line.

Invalid UTF-8 bytes are preserved so that malformed lines can be detected individually
with ``is_valid_utf8``.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    octet_length,
    replace,
    startswith,
    substr,
    when,
)


def normalize_line_endings(content_col: str) -> Column:
    """Return the file content as a string with all line endings converted to LF."""
    return expr(rf"replace(replace(string({content_col}), '\r\n', '\n'), '\r', '\n')")


def split_lines(text_col: str) -> Column:
    """Split ``text_col`` on LF.

    ``split`` would replace malformed bytes, so invalid UTF-8 is split as Latin-1 to preserve them.
    """
    return expr(rf"""
        CASE WHEN is_valid_utf8({text_col}) THEN split({text_col}, '\n')
        ELSE transform(
            split(decode(binary({text_col}), 'ISO-8859-1'), '\n'), line -> string(encode(line, 'ISO-8859-1')))
        END
    """)


def strip_bom(text: Column) -> Column:
    """Drop one leading UTF-8 byte-order mark. The rest need not be valid UTF-8."""
    raw = text.cast("binary")
    without_bom = substr(raw, lit(len(codecs.BOM_UTF8) + 1))
    return (
        when(startswith(raw, lit(codecs.BOM_UTF8)), without_bom)
        .otherwise(raw)
        .cast("string")
    )


def first_line(content_col: str) -> Column:
    """Return the first line without its byte-order mark, or null if the file contains no text."""
    line = expr(
        rf"substring_index(substring_index(string({content_col}), '\n', 1), '\r', 1)"
    )
    return when(~col(content_col).isin(b"", codecs.BOM_UTF8), strip_bom(line))


def line_count(content_col: str) -> Column:
    """Count the lines without splitting the file."""
    text = normalize_line_endings(content_col)
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    has_unterminated_line = ~text.endswith("\n") & (octet_length(content_col) > 0)
    return newline_count + has_unterminated_line.cast("long")


def data_line_count(content_col: str) -> Column:
    """Count the lines after the header."""
    return greatest(line_count(content_col) - 1, lit(0))
