"""CSV and JSON parsing tests: examples and property tests against the reference model. Corrupt input is synthetic."""

import gzip
import json
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from quayside.functions.lines import line_count
from quayside.functions.paths import matches_glob
from quayside.functions.unusual_json import is_unusual
from quayside.operators import unpacking
from quayside.operators.csv_records import scan_files, scan_splits, with_payload
from quayside.operators.json_records import with_json_fields, with_json_string_field
from tests.awkward import BOM, PAYLOADS
from tests.model import rules
from tests.support import assert_same_rows, collect_rows

# Each Hypothesis example triggers a Spark job, so every example contains a batch of inputs.
batch_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

CSV_PIECES = [
    b"a",
    b"B",
    b",",
    b",",
    b"\n",
    b"\r",
    b'"',
    b"\\",
    b"\x01",
    b" ",
    BOM,
    b"\xc3",
    b"\xa9",
    b"\xf0\x9f",
]
JSON_PIECES = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    "\\",
    " ",
    "\n",
    '"a"',
    "0",
    "-",
    ".",
    "e",
    "null",
    "'",
    "\x00",
]

json_scalars = st.sampled_from(
    ["null", "true", "0", "-0.0", "1.50", "2E-3", '""', '"7"', '"é\\n"', '"\\u0041\\""']
)


def json_objects(values):
    objects = st.dictionaries(
        st.sampled_from(['"a"', '"A"', '"source"', '"1"']), values, max_size=3
    )
    return objects.map(
        lambda fields: "{"
        + ",".join(f"{name}:{value}" for name, value in fields.items())
        + "}"
    )


json_values = st.recursive(
    json_scalars,
    lambda children: json_objects(children)
    | st.lists(children, max_size=2).map(lambda items: f"[ {', '.join(items)}]"),
    max_leaves=4,
)


@st.composite
def damaged_json(draw):
    text = draw(json_objects(json_values))
    position = draw(st.integers(0, len(text)))
    inserted = draw(st.sampled_from(["", "", "", *JSON_PIECES]))
    return text[:position] + inserted + text[position + draw(st.integers(0, 1)) :]


def parse_payloads(spark, content, delimiter=","):
    records_df = with_payload(
        scan_files(spark.createDataFrame([(content,)], "content binary"), delimiter)
    )
    return [
        row[0]
        for row in records_df.orderBy("line_no")
        .select(coalesce("payload", "failure_reason"))
        .collect()
    ]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b'first,second\n"x,y",z\n', [r'{"first":"\"x","second":"y\""}']),
        (
            b"first,second\na\n\nb,c",
            ["short_row", "short_row", '{"first":"b","second":"c"}'],
        ),
        (b"first,second,,\nd,\n", ['{"first":"d","second":""}']),
        (b"first,second,first\n1,2,3\n", ['{"first":"3","second":"2"}']),
        (b"\xef\xbb\xbffirst\r\na\rfirst\n", ['{"first":"a"}', '{"first":"first"}']),
        (b"first\n\x1f\n\xff", [r'{"first":"\u001F"}', "invalid_utf8"]),
        (b",,\nanything\n", ["{}"]),
        (b"first,second\n", []),
    ],
)
def test_parses_csv_lines_into_payloads(spark, content, expected):
    assert parse_payloads(spark, content) == expected


@pytest.mark.parametrize("delimiter", [".", "|", "\t", "\\E", "::", "é"])
def test_delimiter_is_treated_as_literal(spark, delimiter):
    assert parse_payloads(
        spark, f"x{delimiter}y\n1,{delimiter}2".encode(), delimiter
    ) == ['{"x":"1,","y":"2"}']


def test_fingerprint_is_md5_of_payload(spark):
    files_df = spark.createDataFrame([(b"first,second\nAda,Oslo\n",)], "content binary")
    assert (
        with_payload(scan_files(files_df)).first().fingerprint
        == "8bfe610533dca7a2786edf05654af84f"
    )


@batch_settings
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_PIECES), max_size=25).map(b"".join),
        min_size=40,
        max_size=40,
    )
)
def test_csv_scan_matches_model_on_arbitrary_bytes(spark, contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file int, content binary"
    )
    records_df = with_payload(scan_files(files_df))
    expected = [
        (
            file_id,
            line.number,
            line.text if line.failure else rules.to_json(line.members),
            line.failure,
        )
        for file_id, content in enumerate(contents)
        for line in rules.parse_file(content)
    ]
    assert_same_rows(
        records_df.selectExpr(
            "file", "line_no", "coalesce(payload, raw_line)", "failure_reason"
        ),
        expected,
    )
    assert_same_rows(
        files_df.select("file", line_count("content")),
        enumerate(len(rules.split_lines(c)) for c in contents),
    )


@settings(batch_settings, max_examples=5)
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_PIECES), max_size=25).map(b"".join), min_size=90
    ),
    st.integers(1, 7),
)
def test_splitting_files_into_blocks_and_chunks_preserves_records(
    spark, contents, split_size
):
    rows = [
        (file_id, gzip.compress(content), "gzip", None, None)
        for file_id, content in enumerate(contents)
    ]
    for file_id, content in enumerate(contents, start=len(contents)):
        rows += [
            (file_id, content, "none", start, start + split_size)
            for start in range(0, len(content), split_size)
        ]
    files_df = spark.createDataFrame(
        rows, "file int, content binary, codec string, block_start long, block_end long"
    )
    with patch.object(unpacking, "PIECE_BYTES", split_size):
        records_df = with_payload(scan_splits(unpacking.split_files(files_df)))
    actual = sorted(
        collect_rows(
            records_df.selectExpr("file", "line_no", "coalesce(payload, raw_line)")
        )
    )
    assert len({row[:2] for row in actual}) == len(actual)
    assert [(file_id, text) for file_id, _, text in actual] == [
        (file_id, line.text if line.failure else rules.to_json(line.members))
        for file_id, content in enumerate(contents * 2)
        for line in rules.parse_file(content)
    ]


@pytest.mark.parametrize(
    "test", [is_unusual, lambda _: lit(True)], ids=["usual", "all unusual"]
)
@batch_settings
@given(st.lists(damaged_json(), min_size=40, max_size=40))
def test_json_parsing_matches_model_on_arbitrary_text(spark, test, texts):
    texts = [*texts, *PAYLOADS]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    with patch("quayside.functions.members.is_unusual", test):
        parsed_df = with_json_fields(df, "text")
        sources_df = with_json_string_field(df, "text", "source")
    for text, names, values in collect_rows(parsed_df):
        fields = rules.parse_json_as_strings(text)
        assert (names, values) == (
            (None, None) if fields is None else (list(fields), list(fields.values()))
        )
    assert_same_rows(sources_df, [(text, rules.extract_source(text)) for text in texts])


def test_long_and_wide_objects_are_parsed_without_truncation(spark):
    objects = [
        {"first": "x" * 300_000},
        {"first": '"\n1' * 100_000},
        {f"name{n}": f"{n}" for n in range(20_000)},
    ]
    texts = [
        (json.dumps(fields, separators=separators),)
        for fields in objects
        for separators in [(",", ":"), None]
    ]
    parsed_rows = collect_rows(
        with_json_fields(spark.createDataFrame(texts, "text string"), "text")
    )
    assert all(
        dict(zip(names, values)) == json.loads(text)
        for text, names, values in parsed_rows
    )


@pytest.mark.parametrize("colon", [":", ": "])
def test_only_long_names_deep_nesting_and_nested_emoji_are_parsed_by_python_fallback(
    spark, colon
):
    cases = [("n" * length, '"v"', "v") for length in (48_000, 75_000)]
    cases += [
        ("a", nested := "[" * depth + "1.0" + "]" * depth, nested)
        for depth in (980, 1_200, 100_000)
    ]
    cases += [
        ("a", f'[ "{emoji}"]', '["\U0001f600"]')
        for emoji in ("\U0001f600", "\\ud83d\\uDE00")
    ]
    cases += [("a", '"\U0001f600"', "\U0001f600"), ("a", '["é"]', '["é"]')]
    df = spark.createDataFrame(
        [(f'{{"{name}"{colon}{value}}}',) for name, value, _ in cases], "text string"
    )
    assert collect_rows(with_json_fields(df, "text").drop("text")) == [
        ([name], [value]) for name, _, value in cases
    ]
    assert [
        int(fallback) for (fallback,) in collect_rows(df.select(is_unusual("text")))
    ] == [0, 1, 0, 1, 1, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "glob",
    ["*", "**", "*/*.csv", "**.csv", "a/?.csv", "a/***", "[a]/b.csv", "a+/b?csv", ""],
)
def test_globs_match_whole_paths(spark, glob):
    paths = [
        "a",
        "a/b.csv",
        "a/b.CSV",
        "a/b/c.csv",
        "a/bb.csv",
        "[a]/b.csv",
        "a+/b.csv",
        "a/\n.csv",
        "a/b.csv\n",
    ]
    matched_df = spark.createDataFrame(
        [(path,) for path in paths], "path string"
    ).filter(matches_glob("path", glob))
    assert_same_rows(
        matched_df, [(path,) for path in paths if rules.glob_matches(glob, path)]
    )
