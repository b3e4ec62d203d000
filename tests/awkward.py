"""A small edge-case dataset. All data is synthetic, including the corrupted text and archives."""

import bz2
import gzip
import json
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard

from tests.model.jobs import Upload

START = datetime(2025, 3, 3, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
BOM = b"\xef\xbb\xbf"

TEXT = pa.string()
TIME = pa.timestamp("us", tz="UTC")
LONG = pa.int64()
UPLOADS = {"upload_id": LONG, "path": TEXT, "uploaded_at": TIME, "content": pa.binary()}
TABLE_COLUMNS = {
    "landing_files": UPLOADS,
    "packed_files": UPLOADS,
    "bulk_lines": {
        "file_id": LONG,
        "line_no": LONG,
        "path": TEXT,
        "uploaded_at": TIME,
        "line": TEXT,
    },
    "envelopes": {
        "envelope_id": LONG,
        "feed": TEXT,
        "source": TEXT,
        "payload": TEXT,
        "arrival_ts": TIME,
        "delivered_at": TIME,
    },
    "typed_envelopes": {"envelope_id": LONG, "source": TEXT, "payload": TEXT},
    "file_claims": {
        "lock_name": TEXT,
        "claim_dir": TEXT,
        "claimed_at": TIME,
        "held": pa.bool_(),
    },
    "target_rows": dict.fromkeys(["source", "first", "second", "third"], TEXT),
    "dead_letters": {"table_row": TEXT, "failure_reason": TEXT},
    "insert_errors": {
        "insert_id": LONG,
        "attempt": pa.int32(),
        "failed_at": TIME,
        "table_name": TEXT,
        "row_fields": pa.list_(pa.struct(dict.fromkeys(["name", "value"], TEXT))),
        "errors": pa.list_(
            pa.struct(dict.fromkeys(["reason", "location", "message"], TEXT))
        ),
    },
    "table_schemas": {
        "table_name": TEXT,
        "column_no": pa.int32(),
        **dict.fromkeys(["column_name", "column_type", "column_mode"], TEXT),
    },
    "job_options": {
        **dict.fromkeys(["job_name", "input_glob", "claim_dir"], TEXT),
        **dict.fromkeys(["poll_seconds", "gap_seconds"], pa.int32()),
        **dict.fromkeys(["field_delimiter", "output_table", "dead_letter_table"], TEXT),
    },
}


def at(seconds):
    return START + timedelta(seconds=seconds)


def build_upload_rows(uploads):
    return [
        (upload_id, path, at(seconds), content)
        for upload_id, (path, seconds, content) in enumerate(uploads, start=1)
    ]


def build_arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(TABLE_COLUMNS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(path: Path, table_name: str, rows) -> None:
    pq.write_table(build_arrow_table(table_name, rows), path)


def write_dataset(output_dir: Path, tables: dict) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


PEOPLE_CSV = b"first,second,third\nAda,Oslo,Norway\nBo,Lima,Peru\nAda,Oslo,Norway\nshort\nshort\n"

LANDING_FILES = [
    ("a/d1/people.csv", 1, PEOPLE_CSV),
    ("a/d1/people-copy.csv", 30, PEOPLE_CSV),
    ("b/d1/people-later.csv", 30.000001, PEOPLE_CSV),
    ("b/d1/people-later-too.csv", 31, PEOPLE_CSV),
    ("b/d1/export.csv", 40, b"first\nversion one\n"),
    ("b/d1/export.csv", 50, b"first\nversion two\n"),
    ("b/d1/export.csv", 50, b"first\nversion three\nversion one\n"),
    ("b/d1/export.csv", 55, b""),
    ("c/d1/export.csv", 35, b"first\nanother folder\n"),
    ("a/d1/export.txt", 70, b"first\nanother extension\nversion one\n"),
    ("a/d1/EXPORT.csv", 71, b"FIRST,Second\nupper,case,extra\n"),
    ("a/d1/order.csv", 72, b"Second,FIRST\ncase,upper\n"),
    ("a/d1/case.csv", 73, b"second,first\ncase,upper\n"),
    (
        "a/d1/endings.csv",
        100,
        BOM + b"first,second\r\na,b\rc,d\n\r\ne,\n\nfirst,second\nf,g",
    ),
    (
        "a/d1/bytes.csv",
        101,
        b"first\nok\n\xff\xfe\ncut \xe2\x82\nhalf \xed\xa0\x80 pair\nnext\xc2\x85line\n",
    ),
    ("a/d1/latin.csv", 102, b"first,R\xe9gion\na,b\na,b\n"),
    ("a/d1/repeat.csv", 103, b"first,second,first\n1,2,3\n9,2,3\n"),
    ("a/d1/twins.csv", 104, b"first,First,fifth\n1,2,3\n"),
    ("a/d1/commas.csv", 105, b",,\nanything\n\nelse,too\n"),
    ("a/d1/blank.csv", 106, b"\nvalue\n\n"),
    ("a/d1/trailing.csv", 107, b"first,second,,\na,b\na,b,,c\na\n"),
    ("a/d1/quotes.csv", 108, b'first,second\n"x,y",z\n"p","q"\n\\,\t\x01\x1f\x7f\n'),
    ("a/d1/own.csv", 109, b"source,first\nx,a\ny,a\n"),
    ("a/d1/Own.csv", 110, b"Source,first\nx,a\n"),
    ("a/d1/only-mark.csv", 111, BOM),
    ("a/d1/only-header.csv", 112, b"first\n"),
    ("a/d1/only-ending.csv", 113, b"\r\n"),
    ("a/d1/empty.csv", 114, b""),
    ("a/d1/marks.csv", 115, BOM + BOM + b"first\n" + BOM + b"x\n"),
    ("d/d1/semi.csv", 200, b"first;second|third\na;b|c\na;b|c\n"),
    ("d/d1/bar.csv", 204, b"first|second|third;\na|b|c\n"),
    ("d/d1/dots.csv", 206, b"first.second\na.b\n"),
    ("d/d1/chain-1.csv", 210, b"first.second\na.b\n"),
    ("d/d1/chain-2.csv", 216, b"first.second\na.b\nc.d\n"),
    ("d/d1/chain-3.csv", 226, b"first.second\na.b\n"),
    (
        "top",
        SECONDS_PER_DAY - 1,
        "first,fifth\n\U0001f600\u2028,e\u0301\x0b\x1f\n".encode(),
    ),
    ("e/d2/a b+c%20d (1).v2.csv", SECONDS_PER_DAY + 5, PEOPLE_CSV),
    ("e/d2/[x]{y}*.csv", SECONDS_PER_DAY + 6, b"first\nglob signs\n"),
    ("e/d2/deep/\uff21.csv", SECONDS_PER_DAY + 60, b"first\nlowest by code point\n"),
    (
        "e/d2/deep/\U0001f600.csv",
        SECONDS_PER_DAY + 60,
        b"first\nlowest by code point\n",
    ),
    (
        "a/d1/people.csv",
        SECONDS_PER_DAY + 70,
        b"first,second\nnew,version\nnew,version\nbad\n",
    ),
    ("a/d3/people.csv", 2 * SECONDS_PER_DAY + 1, b""),
    ("f/d3/again.csv", 2 * SECONDS_PER_DAY + 2, PEOPLE_CSV),
    ("g/d3/again.csv", 2 * SECONDS_PER_DAY + 99, PEOPLE_CSV),
]

# Within the first poll, each successive upload changes the result the earlier ones would have produced.
SUPERSEDING_UPLOADS = [
    ("x/y/b.csv", 1, b"first\nhigher path\n"),
    ("x/x/b.csv", 2, b"first\nolder version\n"),
    ("x/x/b.csv", 3, b"first\nshared\nown\n"),
    ("x/x/a.csv", 4, b"first\nshared\n"),
    ("x/x/a.csv", 40, b"first\nclaimed\n"),
    ("x/x/c.csv", 41, b"first\nshared\n"),
]
SPLIT_POLL_TABLES = SimpleNamespace(
    landing_files=[Upload(*row) for row in build_upload_rows(SUPERSEDING_UPLOADS)],
    file_claims=[],
)

COMPRESSED_FILES = [
    ("p/a.csv.gz", 1, gzip.compress(PEOPLE_CSV)[:-9]),
    ("p/a.csv.bz2", 2, bz2.compress(PEOPLE_CSV)),
    ("p/a.csv.zst", 3, zstandard.compress(b"first\nsame stem\n")),
    ("p/a.csv", 4, b"first\nplain\r\xff"),
    (
        "p/members.gz",
        40,
        gzip.compress(b"first\none\r") + gzip.compress(b"\ntwo\n") + b"\0\0",
    ),
    ("p/members2.bz2", 41, bz2.compress(b"first\nthree\n") + bz2.compress(b"four")),
    (
        "p/members3.zst",
        42,
        zstandard.compress(b"first\nfive\n") + zstandard.compress(b"six\n"),
    ),
    ("p/framed.deflate", 43, zlib.compress(BOM + b"first\nseven\n")),
    ("p/hollow.gz", 44, gzip.compress(b"")),
    ("p/hollow.bz2", 99, bz2.compress(b"first\nthe name is taken\n")),
    ("p/nothing.gz", 45, b""),
    ("p/plain.gz", 46, PEOPLE_CSV),
    ("p/tail.gz", 47, gzip.compress(PEOPLE_CSV) + b"junk"),
    ("p/checksum.gz", 48, gzip.compress(PEOPLE_CSV)[:-8] + bytes(8)),
    ("p/cut.zst", 49, zstandard.compress(PEOPLE_CSV)[:-3]),
    ("p/cut.bz2", 50, bz2.compress(PEOPLE_CSV)[:-3]),
    ("p/cut.deflate", 51, zlib.compress(PEOPLE_CSV)[:-3]),
    ("p/upper.GZ", 52, b"first\nnot packed\n"),
]

BULK_FILES = {
    (1, "x/big.csv", 5): {
        7: "a,b",
        1: "\ufefffirst,second",
        2: "a,b",
        3: None,
        4: "x",
        5: "x",
        9: "first,second",
    },
    (2, "y/big.txt", 6): {1: "first", 2: "the name is taken"},
    (3, "x/also.csv", 7): {1: "first,second", 2: "a,b", 3: "c,d,e", 0: "before,header"},
    (4, "a/late.csv", 8): {2: "no", 3: "header"},
    (5, "b/late.csv", 99): {1: "first,second", 2: "a,b"},
    (6, "x/unreadable.csv", 9): {1: None, 2: "a", 3: None},
    (7, "x/unknown.csv", 9): {1: "first,fifth,", 2: "a,b", 3: ""},
}

PAYLOADS = [
    '{"first":"a","second":"b"}',
    '{"second":"b","first":"a"}',
    '{"FIRST":"a","second":"b","third":null}',
    ' { "first" : "\\u0061" ,\n"second":"b"}\t',
    '{"source":"own","first":"a","second":"b"}',
    '{"first":"a","sent_at":"1","second":"b"}',
    '{"first":"a","second":"b","third":""}',
    '{"first":"x","second":"b","first":"a"}',
    '{"Source":"own"}',
    '{"first":"a","First":"b","x":"1","X":"2"}',
    '{"Zeta":null,"":"1"," first":"2","RÉGION":"3","\U0001f600":"4","\uff21":"5"}',
    '{"first":1.50,"second":-0,"third":1E+3}',
    '{"first":true,"second":{"a": [1.0, null, "x 1.0"], "b": {}},"third":[ ]}',
    '{"fifth":"\\u001f\\b\\/\\"\\\\\\ud83d\\ude00\u2028\x7f","sixth":12345678901234567890123}',
    '{"first":"\\",\\"second\\":\\"1"}',
    "{}",
    *(
        "",
        " ",
        "null",
        "[]",
        '[{"first":"a"}]',
        '"text"',
        "12",
        "a,b,c",
        "{'first':'a'}",
        '{first:"a"}',
    ),
    *(
        '{"first":"a"',
        '{"first":"a',
        '{"first":"a",}',
        '{"first":"a"}}',
        '{"first":"a"} x',
        '{"first":"a"}{}',
    ),
    *(
        '{"first":"a"},{}',
        '{"first":"a"}]}',
        '{"first":NaN}',
        '{"first":01}',
        '{"first":1.}',
        '{"first":-}',
    ),
    *(
        '{"first":"\t"}',
        '{"first":"\\x"}',
        '{"first":tru}',
        '{1:"a"}',
        '{"first":{"a"}}',
        '{"first":"a"/**/}',
    ),
]


def _envelopes():
    rows = [
        ("ab"[i % 2], f"mixed-{i % 3}.csv", payload, 1 + i / 100, 2)
        for i, payload in enumerate(PAYLOADS * 2)
    ]
    chain_payload = '{"first":"chain"}'
    rows += [
        (None, f"chain-{second % 3}.csv", chain_payload, second, second + 1)
        for second in (100, 108, 116, 126, 126, 135)
    ]
    rows += [
        ("c", "edge.csv", '{"first":"edge"}', second, second)
        for second in (200, 209.999999, 219.999999)
    ]
    rows += [
        ("c", source, '{"first":"tie"}', 300, 290)
        for source in ("\U0001f600", "\uff21", "\uff21")
    ]
    rows += [
        ("c", "hour.csv", f'{{"first":"at {second}"}}', second, second)
        for second in (3590, 3595, 3599, 3620)
    ]
    rows += [
        ("c", "long.csv", '{"first":"long"}', 7000 + 9 * i, 7000 + 11 * i)
        for i in range(40)
    ]
    rows += [
        (
            "d",
            "night.csv",
            '{"first":"night"}',
            SECONDS_PER_DAY + second,
            SECONDS_PER_DAY + second,
        )
        for second in (-12, -3, 4, 13, 30)
    ]
    rows += [
        (
            "d",
            "late.csv",
            '{"first":"night"}',
            SECONDS_PER_DAY + second,
            SECONDS_PER_DAY + 500,
        )
        for second in (-4, -3, -2)
    ]
    rows += [
        ("d", "later.csv", chain_payload, 127, 3 * SECONDS_PER_DAY),
        ("d", "later.csv", chain_payload, 2 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
    ]
    for file_no in range(21):
        numbers = (
            range(3 * file_no, 3 * file_no + 6)
            if file_no < 9
            else range(100 + 2 * file_no, 104 + 2 * file_no)
        )
        rows += [
            (
                "e",
                f"rolling-{file_no * 5 % 21:02}.csv",
                f'{{"first":"{n}"}}',
                900 - file_no,
                900,
            )
            for n in numbers
        ]
        rows += [
            ("e", f"rolling-{file_no:02}.csv", f'{{"first":"n/a {n}"}}', 900, 900)
            for n in range(3)
        ]
    rows += [
        ("f", f"crowd-{file_no:02}.csv", f'{{"third":"{n}"}}', 950, 950)
        for file_no in range(20)
        for n in range(3)
    ]
    return [(1000 - i, *row[:3], at(row[3]), at(row[4])) for i, row in enumerate(rows)]


def _build_typed_envelopes():
    numbers = [
        "+07",
        " -0 ",
        "1.005",
        "-1.005",
        "5E-3",
        "1e999",
        "1e-999999999",
        ".5",
        "5.",
        "1\n",
        "NaN",
        "٣",
        "1d",
    ]
    numbers += [
        "9999999999.994",
        "9999999999.995",
        str(2**31),
        str(-(2**31)),
        str(2**63 - 1),
        str(2**63),
    ]
    numbers += ["", " ", None]
    time_suffixes = [
        "T02:30:00",
        " 02:30:00.5Z",
        "T23:59:59.123456-05:30",
        "T24:00:00",
        "T00:00:60",
        "T10:15",
        "t10:15:00",
        "",
    ]
    values_by_field = {
        **dict.fromkeys(["order_no", "quantity", "price", "weight", "buyer"], numbers),
        "paid": ["TRUE", " false", True, "yes", "1", "t", "falſe", ""],
        "ordered_on": [
            "2024-02-29",
            "2025-02-29",
            "2025-3-4",
            "1500-01-01",
            "0000-01-01",
            "2025-03-04\t",
            " ",
            None,
        ],
        "sent_at": [
            day + suffix
            for day in ("2025-03-30", "1969-12-31", "2025-02-30")
            for suffix in time_suffixes
        ],
        "Price": [1.5, [1]],
        "other": ["x"],
    }
    base_order = {"order_no": 1, "ordered_on": "2025-03-03"}
    payloads = [
        json.dumps({**base_order, field: value})
        for field, values in values_by_field.items()
        for value in values
    ]
    payloads += [
        "{}",
        '{"order_no":"x","weight":"y"}',
        '{"order_no":"x","ordered_on":"y","paid":0}',
    ]
    payloads += ['{"paid":1,"PAID":2}']
    return [
        (envelope_id, "orders.json", payload)
        for envelope_id, payload in enumerate([*payloads, payloads[0], "{"])
    ]


def _build_bulk_lines():
    rows = [
        (file_id, line_no, path, at(seconds), line)
        for (file_id, path, seconds), lines in BULK_FILES.items()
        for line_no, line in lines.items()
    ]
    return rows + rows[:5]


def _build_attempt(insert_id, attempt, fields, errors):
    return (
        insert_id,
        attempt,
        at(100 - 7 * attempt % 10),
        f"table-{attempt}",
        fields,
        errors,
    )


TIMEOUT = ("timeout", None, "slow")
INVALID = ("invalid", "first", None)

TABLES = {
    "landing_files": build_upload_rows(LANDING_FILES),
    "packed_files": build_upload_rows(COMPRESSED_FILES),
    "bulk_lines": _build_bulk_lines(),
    "envelopes": _envelopes(),
    "typed_envelopes": _build_typed_envelopes(),
    "file_claims": [
        ("people-copy.lock", "main", at(-9), True),
        ("people.lock", "main", at(-9), False),
        ("people.lock", "trial", at(-9), True),
        ("people.lock", "early", at(-99), True),
        ("export.lock", "main", at(-8), None),
        ("gone.lock", "main", at(-7), False),
        ("lost.lock", "main", at(-7), True),
        ("Twins.lock", "main", at(-7), True),
        (".lock", "main", at(-7), True),
        ("repeat.LOCK", "main", at(-6), True),
        ("latin", "main", at(-6), True),
    ],
    "target_rows": [
        *[("people.csv", "Ada", "Oslo", "Norway")] * 3,
        ("people.txt", "Ada", "Oslo", "Norway"),
        ("latin.csv", "a", "b", None),
        ("latin.csv", "a", "b", None),
        ("export.csv", " Bo ", "\tLima", ""),
        ("export.csv", "é", "  ", None),
        ("export.csv", "e\u0301", "Lima", "Peru"),
        ("swapped.csv", "Oslo", "Ada", "Peru"),
        ("swapped.csv", "Lima", "\U0001f600" * 7, "Norway"),
        ("", "n/a", "n/a", "n/a"),
        (None, "Bo", "Lima", "Peru"),
        *[(None, None, None, None)] * 2,
    ],
    "dead_letters": [
        *[('{"first":"a","Fifth":"Oslo","source":"x.csv"}', "unknown_field:fifth")] * 2,
        (
            '{"first":"a","fifth":"Lima","second":"c","source":"w.csv"}',
            "unknown_field:fifth,fifth",
        ),
        (
            '{"SENT_AT":"1","sent_at":"2","third":null,"source":"people.csv"}',
            "unknown_field:sent_at",
        ),
        (
            '{"surname":"Ada","town":"Oslo","land":"","source":"y"}',
            "unknown_field:land,surname,town",
        ),
        ('{"town":"Bergen","fifth":"x","source":"y"}', "unknown_field:fifth,town"),
        ('{"":"a"," first":"b","Source":"z.csv"}', "unknown_field:, first"),
        ('{"raw_line":"a","source":"x.csv"}', "short_row"),
        ('{"source":12}', "odd:a:b,"),
        ('{"source": "12"}', "odd:"),
        ('{"source":"x.csv","source":true}', "odd"),
        ('{"source":{"source":"x.csv"}}', ""),
        ("{}", ":"),
        ('{"first":"a","source":"cut.csv"', "Unknown_field:fifth"),
        ("{first=a, source=free.csv}", "insert refused"),
    ],
    "insert_errors": [
        _build_attempt(1, 1, [("first", "a")], [TIMEOUT]),
        *[
            _build_attempt(
                1,
                2,
                [("first", "b"), (None, "x"), ("second", None), ("first", "c")],
                [TIMEOUT, INVALID],
            )
        ]
        * 2,
        _build_attempt(1, 3, [("first", "d")], [INVALID]),
        *[_build_attempt(2, 1, [("first", "a")], None)] * 2,
        _build_attempt(2, 4, [None, ("first", '"\n')], []),
        _build_attempt(3, 1, [], [(None, None, None), ("Invalid", "", ""), None]),
        *[
            _build_attempt(length, 1, [], [("timeout", None, "\U0001f600" * length)])
            for length in (32, 33)
        ],
        _build_attempt(4, 2, [], [None, ("notImplemented", None, None)]),
        _build_attempt(5, 2, [], [None, ("notImplemented", None, None)]),
    ],
    "table_schemas": [
        *[
            ("records", n, name, "STRING", None)
            for n, name in enumerate(["source", "first", "second", "third"], 1)
        ],
        *[
            ("Strict one", n, name, "STRING", "REQUIRED")
            for n, name in enumerate(["Third", "First", "Source"], 1)
        ],
        ("Strict one", 4, "second", "STRING", "NULLABLE"),
        ("Strict one", 5, "FIRST", "STRING", "REQUIRED"),
        ("bare", 1, "first", "STRING", "NULLABLE"),
    ],
    "job_options": [
        ("defaults", "*/*/*.csv", "main", None, None, None, "records", "failed"),
        ("long gap", "d/d?/**", "trial", 2, 10, ".", "records", "failed"),
        (
            "strict",
            "**e*.csv",
            "trial",
            60,
            2 * SECONDS_PER_DAY,
            None,
            "Strict one",
            "failed",
        ),
        ("literal", "e/d2/[x]{y}*", "none", 1, 1, "||", "bare", "failed"),
        ("nothing", "*.csv", "main", None, None, None, "records", "failed"),
        ("no table", "**", "main", None, None, None, "Records", "failed"),
        ("no gap", "**", "main", 30, 0, None, "absent", "failed"),
        ("no delimiter", "**", "main", None, None, "", "records", "failed"),
    ],
}
