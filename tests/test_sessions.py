"""Check the session operators against a sort-based reference model on data with hot payloads and bursts."""

import random
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count_distinct, lit

from quayside.audits.gap_sweep import sweep_gaps
from quayside.audits.timing import peak_open_sessions
from quayside.operators.hot_keys import HotKeys, with_previous_row
from quayside.operators.json_records import with_fingerprint
from quayside.operators.session_rows import aggregate_sessions, number_session_rows
from quayside.operators.sessions import CELLS_PER_BLOCK, Sessionizer
from tests.awkward import START
from tests.model import reports, rules
from tests.support import assert_same_rows, make_envelope_rows, create_dataframe


@pytest.fixture(scope="module")
def envelopes():
    """Return skewed envelopes in equal thirds: a single-file burst, one payload spread over time, and a long tail."""
    rng = random.Random(7)
    burst = [("burst", "same.csv", 500)] * 1000
    steady = [("steady", rng.choice("abc"), rng.randrange(8000)) for _ in range(1000)]
    tail = [
        (f"rare {rng.randrange(400)}", rng.choice("abc"), rng.randrange(60))
        for _ in range(1000)
    ]
    return make_envelope_rows(rng.sample(burst + steady + tail, 3000))


@pytest.fixture(scope="module")
def rows(spark, envelopes):
    return with_fingerprint(create_dataframe(spark, "envelopes", envelopes))


def get_deduplicated_seconds(spark, seconds):
    df = with_fingerprint(
        create_dataframe(
            spark,
            "envelopes",
            make_envelope_rows(("x", "a", second) for second in seconds),
        )
    )
    return sorted(
        seconds[row.envelope_id - 1] for row in Sessionizer().deduplicate(df).collect()
    )


@pytest.mark.parametrize(
    ("seconds", "survivors"),
    [
        ([0, 9.999999], [0]),
        ([0, 10], [0, 10]),
        ([142, 132, 124, 116, 108, 100], [100, 142]),
    ],
)
def test_interval_equal_to_gap_starts_new_session(spark, seconds, survivors):
    assert get_deduplicated_seconds(spark, seconds) == survivors


@pytest.mark.parametrize("block", [-1, 0, 42_000])
def test_sessions_span_time_block_boundaries(spark, block):
    boundary = block * CELLS_PER_BLOCK * 10 - START.timestamp()
    assert get_deduplicated_seconds(
        spark, [boundary - 13, boundary - 4, boundary + 5, boundary + 15]
    ) == [boundary - 13, boundary + 15]


@pytest.mark.parametrize(
    ("gap", "block_cells"), [(1, CELLS_PER_BLOCK), (10, 5), (45, 1)]
)
def test_session_operators_match_model(rows, envelopes, gap, block_cells, monkeypatch):
    monkeypatch.setattr("quayside.operators.sessions.CELLS_PER_BLOCK", block_cells)
    sessionizer = Sessionizer(gap)
    expected_sessions = rules.sessionize_by_payload(envelopes, gap)
    session_sizes = [
        (session[0].envelope_id, len(session)) for session in expected_sessions
    ]
    assert_same_rows(
        sessionizer.deduplicate(rows).select("envelope_id"),
        [row[:1] for row in session_sizes],
    )
    assert_same_rows(
        sessionizer.deduplicate_counting(rows).select("envelope_id", "members"),
        session_sizes,
    )
    source_counts = [
        (session[0].arrival_ts, len({row.source for row in session}))
        for session in expected_sessions
    ]
    assert_same_rows(
        aggregate_sessions(rows, sessionizer, count_distinct("source")).drop(
            "fingerprint"
        ),
        source_counts,
    )
    assert_same_rows(
        sessionizer.summarise(rows).select("session_start", "sources"), source_counts
    )
    halves = [rows.filter(f"envelope_id % 2 = {remainder}") for remainder in (0, 1)]
    even_spans_df, odd_spans_df = (
        sessionizer.spans(df, sessionizer.first_row(rows)).drop("cell") for df in halves
    )
    merged_twice_df = sessionizer.merge(
        sessionizer.merge(even_spans_df).unionByName(odd_spans_df)
    )
    assert_same_rows(
        merged_twice_df.select("kept.envelope_id", "members"), session_sizes
    )
    merged_by_block_df = sessionizer.merge_by_block(
        sessionizer.merge(even_spans_df).unionByName(odd_spans_df)
    )
    assert_same_rows(
        sessionizer.merge(merged_by_block_df, edges_only=True), merged_twice_df
    )
    assert_same_rows(
        number_session_rows(rows, sessionizer).selectExpr(
            "envelope_id", "member_no", "members", "kept.envelope_id AS kept"
        ),
        [
            (row.envelope_id, row_number, len(session), session[0].envelope_id)
            for session in expected_sessions
            for row_number, row in enumerate(session, start=1)
        ],
    )


@pytest.mark.parametrize(
    ("audit", "model"),
    [
        (sweep_gaps, reports.dedup_gap_sweep),
        (peak_open_sessions, reports.open_session_peak),
    ],
)
def test_audits_match_model_for_hot_sessions_spanning_minutes_and_hours(
    rows, envelopes, audit, model
):
    assert_same_rows(audit(rows), model(SimpleNamespace(envelopes=envelopes)))


def test_gap_sweep_detects_source_change_at_hour_boundary(spark):
    envelopes = make_envelope_rows(
        [("hot", "a", 3599.9)] * 50
        + [("hot", "b", 3600)] * 50
        + [("hot", "b", 20_000)] * 50
    )
    expected = reports.dedup_gap_sweep(SimpleNamespace(envelopes=envelopes))
    assert_same_rows(
        sweep_gaps(create_dataframe(spark, "envelopes", envelopes)), expected
    )


def test_deduplication_is_idempotent(rows):
    deduplicated_df = Sessionizer().deduplicate(rows)
    assert_same_rows(
        Sessionizer().deduplicate(deduplicated_df.repartition(7)), deduplicated_df
    )


def test_previous_row_is_found_across_slices(rows, envelopes):
    actual_df = with_previous_row(
        rows, "payload", ["arrival_ts", "source", "envelope_id"], ["envelope_id"]
    )
    expected = [
        (row.envelope_id, previous_row and previous_row.envelope_id)
        for group in rules.group_by_key(
            envelopes, lambda envelope: envelope.payload
        ).values()
        for previous_row, row in pairwise([None, *sorted(group, key=rules.by_arrival)])
    ]
    assert_same_rows(
        actual_df.selectExpr("envelope_id", "previous.envelope_id AS before"), expected
    )


def test_hot_keys_including_bursts_are_detected_and_split_into_small_slices(rows):
    hot_keys = HotKeys(rows, "payload", Sessionizer().order)
    sliced_df = hot_keys.apply(
        ordinary=lambda df: df.limit(0).withColumn("slice", lit(0)),
        hot=hot_keys.with_slice,
    )
    slice_counts = sliced_df.groupBy("payload", "slice").count().collect()
    assert {row.payload for row in slice_counts} == {"burst", "steady"}
    assert max(row["count"] for row in slice_counts) < 300
