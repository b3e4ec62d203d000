"""Core rules of the reference model: CSV and JSON parsing, routing, file admission and sessionization."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TARGET = ("source", "first", "second", "third")


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def md5(data):
    return hashlib.md5(data.encode() if isinstance(data, str) else data).hexdigest()


def get_file_name(path):
    return path.rpartition("/")[2]


def get_file_stem(name):
    return name.rpartition(".")[0] if "." in name else name


def get_file_key(upload):
    return get_file_stem(get_file_name(upload.path))


def poll_of(upload, seconds=30):
    return upload.uploaded_at + (EPOCH - upload.uploaded_at) % timedelta(
        seconds=seconds
    )


def hour_of(time):
    return time.replace(minute=0, second=0, microsecond=0)


def glob_matches(glob, path):
    if not glob:
        return not path
    if glob.startswith("**"):
        return any(glob_matches(glob[2:], path[i:]) for i in range(len(path) + 1))
    if glob[0] == "*":
        return any(
            glob_matches(glob[1:], path[i:]) for i in range(len(path.split("/")[0]) + 1)
        )
    first_char_matches = bool(path) and (
        path[0] != "/" if glob[0] == "?" else path[0] == glob[0]
    )
    return first_char_matches and glob_matches(glob[1:], path[1:])


def split_lines(content):
    lines = re.split(rb"\r\n|\r|\n", content)
    return lines[:-1] if lines[-1] == b"" else lines


def split_lines_without_bom(content):
    return split_lines(content.removeprefix(b"\xef\xbb\xbf"))


def try_decode(line):
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def parse_header(content):
    lines = split_lines_without_bom(content)
    return try_decode(lines[0]) if lines else None


def get_column_positions(header, delimiter=","):
    columns = header.split(delimiter)
    while header and columns and columns[-1] == "":
        columns.pop()
    return columns


class ParsedLine(NamedTuple):
    number: int
    members: dict | None
    text: str | None
    failure: str | None


def parse_line(header, line_number, line, display_text, delimiter=","):
    if header is None or line is None:
        return ParsedLine(line_number, None, display_text, "invalid_utf8")
    columns = get_column_positions(header, delimiter)
    values = line.split(delimiter)
    if len(values) < len(columns):
        return ParsedLine(line_number, None, display_text, "short_row")
    return ParsedLine(line_number, dict(zip(columns, values)), display_text, None)


def parse_file(content, delimiter=","):
    header = parse_header(content)
    return [
        parse_line(
            header,
            line_number,
            try_decode(line),
            line.decode(errors="replace"),
            delimiter,
        )
        for line_number, line in enumerate(
            split_lines_without_bom(content)[1:], start=2
        )
    ]


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""


def to_json(value):
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_json(name)}:{to_json(item)}" for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_json, value)) + "]"
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\u(....)|\\.",
        lambda escape: "\\u" + escape[1].upper() if escape[1] else escape[0],
        text,
    )


def parse_json_object(text):
    try:
        value = json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_as_strings(text):
    fields = parse_json_object(text)
    if fields is None:
        return None
    return {
        name: item if item is None or type(item) is str else to_json(item)
        for name, item in fields.items()
    }


def extract_source(text):
    source = (parse_json_object(text) or {}).get("source")
    return source if type(source) is str else None


def stamped(fields, source):
    return {
        **{name: value for name, value in fields.items() if name != "source"},
        "source": source,
    }


def get_failure_reason(fields, columns=TARGET, required=()):
    names = [name.lower() for name in fields]
    values = dict(zip(names, fields.values()))
    violations = {
        "duplicate_field": {name for name in names if names.count(name) > 1},
        "unknown_field": set(names) - {column.lower() for column in columns},
        "missing_required": {
            column.lower() for column in required if values.get(column.lower()) is None
        },
    }
    return next(
        (
            f"{code}:{','.join(sorted(field_names))}"
            for code, field_names in violations.items()
            if field_names
        ),
        None,
    )


class RoutingResult(NamedTuple):
    outcome: str
    source: str | None = None
    first: str | None = None
    second: str | None = None
    third: str | None = None
    table_row: str | None = None
    failure_reason: str | None = None


def get_column_values(fields, columns):
    values = {name.lower(): value for name, value in fields.items()}
    return tuple(values.get(column) for column in columns)


def route_line(line, source, columns=TARGET, required=()):
    if line.failure:
        row_json = to_json({"raw_line": line.text, "source": source})
        return RoutingResult(
            "dead", source, table_row=row_json, failure_reason=line.failure
        )
    row = stamped(line.members, source)
    if reason := get_failure_reason(row, columns, required):
        return RoutingResult(
            "dead", source, table_row=to_json(row), failure_reason=reason
        )
    return RoutingResult("loaded", *get_column_values(row, TARGET))


def route_envelope(envelope, columns=TARGET, required=()):
    fields = parse_json_as_strings(envelope.payload)
    line = ParsedLine(
        0, fields, envelope.payload, "invalid_json" if fields is None else None
    )
    return route_line(line, envelope.source, columns, required)


def admit_uploads(uploads, locked_keys=(), poll=poll_of):
    """Return the admitted upload for each file stem, processing polls in order."""
    admitted = {}
    for _, batch in sorted(
        group_by_key((upload for upload in uploads if upload.content), poll).items()
    ):
        latest_by_path = {
            upload.path: upload
            for upload in sorted(batch, key=lambda u: (u.uploaded_at, u.upload_id))
        }
        for _, upload in sorted(latest_by_path.items()):
            if get_file_key(upload) not in locked_keys:
                admitted.setdefault(get_file_key(upload), upload)
    return admitted


def sessionize(rows, key, sort_key, gap_seconds=10):
    """Group rows into sessions per key, ordered by ``sort_key``, whose first element must be the timestamp."""
    sessions = []
    for group in group_by_key(rows, key).values():
        previous_ts = None
        for row in sorted(group, key=sort_key):
            if previous_ts is None or sort_key(row)[0] - previous_ts >= timedelta(
                seconds=gap_seconds
            ):
                sessions.append([])
            sessions[-1].append(row)
            previous_ts = sort_key(row)[0]
    return sessions


def by_arrival(envelope):
    return envelope.arrival_ts, envelope.source, envelope.envelope_id


def sessionize_by_payload(envelopes, gap_seconds=10):
    return sessionize(
        envelopes, lambda envelope: envelope.payload, by_arrival, gap_seconds
    )


def get_lock_states(file_claims, claim_dir="main"):
    """Map each file stem that has a lock to whether that lock is held."""
    return {
        lock.lock_name.removesuffix(".lock"): bool(lock.held)
        for lock in file_claims
        if lock.claim_dir == claim_dir and lock.lock_name.endswith(".lock")
    }


def get_locked_keys(file_claims, claim_dir="main"):
    return {
        stem
        for stem, is_held in get_lock_states(file_claims, claim_dir).items()
        if is_held
    }


def get_table_schemas(table_schemas):
    """Return the column names and required column names for each table."""
    return {
        table: (
            [c.column_name for c in columns],
            [c.column_name for c in columns if c.column_mode == "REQUIRED"],
        )
        for table, columns in group_by_key(
            table_schemas, lambda column: column.table_name
        ).items()
    }
