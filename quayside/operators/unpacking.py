"""Read compressed and uncompressed files of any size in bounded memory, and detect corrupt files.

Spark only decompresses while reading from storage, and a corrupt file either fails the job or is
silently truncated. Python workers therefore decompress the files and pass text chunks to the JVM to parse.
Each file is represented by a row with a ``codec`` and either its ``content`` or a ``path`` relative to ``folder``.
"""

import bz2
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CODECS_BY_EXTENSION = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".zst": "zstd",
}
NO_COMPRESSION = "none"
PIECE_BYTES = 2**20
OUTPUT_BATCH_BYTES = 16 * 2**20

_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS + 16),
    "bzip2": bz2.BZ2Decompressor,
    "deflate": zlib.decompressobj,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# At each codec's maximum compression ratio, this much input decompresses to 16 MB. Bzip2 limits its own output.
_INPUT_CHUNK_BYTES = {"gzip": 2**14, "bzip2": 2**14, "deflate": 2**14, "zstd": 2**9}

_LINE_END = re.compile(rb"\r\n|\r|\n")
_PEEK_BYTES = 2**16

# Pickle the worker functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FileReader = Callable[[pa.NativeFile, dict[str, Any]], Iterable[tuple]]


class CorruptFileError(ValueError):
    """Raised when a file is truncated, corrupt or not in the format its extension indicates."""


def infer_codec(path: str) -> Column:
    """Infer the compression codec from the file extension (case-sensitive)."""
    matches = [
        when(col(path).endswith(extension), codec)
        for extension, codec in CODECS_BY_EXTENSION.items()
    ]
    return coalesce(*matches, lit(NO_COMPRESSION))


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path for use in Python workers."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location.rstrip("/")), safe=":/@")
    )


def with_file_stats(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Read each file in full and add ``raw_bytes``, ``raw_md5`` and ``line_count``, all null for corrupt files."""
    return _read_files(
        files,
        folder,
        _compute_file_stats,
        "raw_bytes long, raw_md5 string, line_count long",
    )


def split_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Split files into rows whose ``content`` is the header plus about ``PIECE_BYTES`` of lines from ``piece_start``.

    For uncompressed files, optional ``block_start`` and ``block_end`` columns restrict the read to
    lines that start in that byte range. Fails if a file is corrupt.
    """
    return _read_files(
        files,
        folder,
        partial(_read_splits, PIECE_BYTES),
        "piece_start long, content binary",
    )


def iter_decompressed_chunks(
    file: pa.NativeFile, codec: str, chunk_bytes: int = PIECE_BYTES
) -> Iterator[bytes]:
    """Yield decompressed chunks from all concatenated members, raising ``CorruptFileError`` on reaching corruption."""
    raw_chunks = iter(partial(file.read, min(chunk_bytes, file.size())), b"")
    if codec == NO_COMPRESSION:
        yield from raw_chunks
        return
    step = _INPUT_CHUNK_BYTES[codec]
    decompressor = None
    member_eof = False
    try:
        for data in (
            chunk[start : start + step]
            for chunk in raw_chunks
            for start in range(0, len(chunk), step)
        ):
            # Gzip files may be padded with zeros.
            while data := (
                data.lstrip(b"\0") if member_eof and codec == "gzip" else data
            ):
                decompressor = (
                    _DECOMPRESSORS[codec]()
                    if decompressor is None or member_eof
                    else decompressor
                )
                yield from _decompress(decompressor, data, chunk_bytes)
                member_eof = decompressor.eof
                data = decompressor.unused_data if member_eof else b""
    except (zlib.error, zstandard.ZstdError) as error:
        raise CorruptFileError(str(error)) from error
    if decompressor is not None and not member_eof:
        raise CorruptFileError("the file is cut short")


def _decompress(decompressor: Any, data: bytes, chunk_bytes: int) -> Iterator[bytes]:
    if not isinstance(decompressor, bz2.BZ2Decompressor):
        decompressed = decompressor.decompress(data)
        yield from (
            decompressed[start : start + chunk_bytes]
            for start in range(0, len(decompressed), chunk_bytes)
        )
        return
    try:
        yield decompressor.decompress(data, chunk_bytes)
        while not decompressor.eof and not decompressor.needs_input:
            yield decompressor.decompress(b"", chunk_bytes)
    except OSError as error:
        raise CorruptFileError(str(error)) from error


def _compute_file_stats(file: pa.NativeFile, row: dict[str, Any]) -> list[tuple]:
    size = 0
    digest = hashlib.md5()
    newline_count = 0
    last_byte = b"\n"
    try:
        for chunk in filter(None, iter_decompressed_chunks(file, row["codec"])):
            size += len(chunk)
            digest.update(chunk)
            newline_count += (
                chunk.count(b"\n")
                + chunk.count(b"\r")
                - (last_byte + chunk).count(b"\r\n")
            )
            last_byte = chunk[-1:]
    except CorruptFileError:
        return [(None, None, None)]
    return [(size, digest.hexdigest(), newline_count + (last_byte not in b"\r\n"))]


def _read_splits(
    piece_bytes: int, file: pa.NativeFile, row: dict[str, Any]
) -> Iterator[tuple[int, bytes]]:
    start, header = 0, None
    if row.get("block_start") or row.get("block_end"):
        start = _find_line_start(file, row["block_start"])
        end = _find_line_start(file, row["block_end"] or file.size())
        header = (
            file.read_at(_find_line_start(file, 1), 0).rstrip(b"\r\n")
            if start
            else None
        )
        file = file.get_stream(start, end - start)
        chunks = iter(partial(file.read, piece_bytes), b"")
    else:
        chunks = iter_decompressed_chunks(file, row["codec"], piece_bytes)
    for lines in _iter_line_aligned_chunks(chunks, piece_bytes):
        size = len(lines)
        if header is None:
            header, lines = (*_LINE_END.split(lines, maxsplit=1), b"")[:2]
        if lines:
            yield start, header + b"\n" + lines
        start += size


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, file.size(), _PEEK_BYTES):
        line_end = _LINE_END.search(file.read_at(_PEEK_BYTES + 1, start))
        if line_end and line_end.start() < _PEEK_BYTES:
            return start + line_end.end()
    return file.size()


def _iter_line_aligned_chunks(
    chunks: Iterable[bytes], piece_bytes: int
) -> Iterator[bytes]:
    """Rechunk a byte stream at line boundaries. A trailing CR stays buffered because an LF may follow."""
    buffer, search_start = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= piece_bytes:
            if (
                end := max(
                    buffer.rfind(b"\n", search_start),
                    buffer.rfind(b"\r", search_start, -1),
                )
                + 1
            ):
                yield bytes(buffer[:end])
                del buffer[:end]
            search_start = max(0, len(buffer) - 1)
    if buffer:
        yield bytes(buffer)


def _read_files(
    files: DataFrame, folder: str | None, reader: FileReader, added: str
) -> DataFrame:
    """Return one row per tuple from ``reader``, keeping all input columns but ``content``. Skip missing files."""
    added_schema = StructType.fromDDL(added)
    base_schema = files.drop("content").schema
    added_types = to_arrow_schema(added_schema).types

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder) if folder else (None, None)

        def read_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            reader_cols = [
                name
                for name in ("path", "codec", "block_start", "block_end")
                if name in base_schema.names
            ]
            for row_index, row in enumerate(batch.select(reader_cols).to_pylist()):
                try:
                    if folder:
                        file = filesystem.open_input_file(f"{root}/{row['path']}")
                    else:
                        file = pa.BufferReader(batch["content"][row_index].as_buffer())
                except FileNotFoundError:
                    continue
                with file:
                    yield from ((row_index, *values) for values in reader(file, row))

        for batch in batches:
            for rows in _batch_by_size(read_batch(batch)):
                row_indices, *columns = zip(*rows, strict=True)
                base_cols = (
                    batch.select(base_schema.names).take(list(row_indices)).columns
                )
                yield pa.record_batch(
                    [*base_cols, *map(pa.array, columns, added_types)],
                    base_schema.names + added_schema.names,
                )

    return files.mapInArrow(
        read_partition, StructType([*base_schema, *added_schema]).toNullable()
    )


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches of bounded size, since decompressed output can be many times larger than the input."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sys.getsizeof(row[-1])
        if batch_bytes >= OUTPUT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
