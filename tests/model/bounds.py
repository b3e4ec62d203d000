"""Checks for approximate or nondeterministic plans. Each function asserts that the given rows are a valid result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.model import jobs, rules
from tests.model.rules import group_by_key, md5

MICROSECOND = timedelta(microseconds=1)
COLUMNS = ("first", "second", "third")


def ingest_shared_claims(tables, rows):
    claim_owners = {row[0]: row[3] for row in rows}
    assert set(claim_owners.values()) <= {"a", "b"}
    assert sorted(rows) == sorted(jobs.shared_claims(tables, claim_owners))


def object_store_claims(tables, rows):
    locks = rules.get_lock_states(tables.file_claims)
    requested_keys = set(rules.admit_uploads(tables.landing_files))
    assert sorted(row[0] for row in rows) == sorted(requested_keys | set(locks))
    for key, state_before, held, grants, winner in rows:
        assert (
            state_before
            == {True: "held", False: "released", None: "absent"}[locks.get(key)]
        )
        assert held == (key in requested_keys or locks[key])
        assert grants == (key in requested_keys and not locks.get(key))
        assert winner in (("a", "b") if grants else (None,))


def distinct_records_approx(tables, rows):
    groups = defaultdict(list)
    for e in tables.envelopes:
        for group in (
            ("feed_day", e.feed, e.arrival_ts.date()),
            ("feed", e.feed, None),
            ("all", None, None),
        ):
            groups[group].append(e.payload)
    assert Counter(row[:4] for row in rows) == Counter(
        (*group, len(payloads)) for group, payloads in groups.items()
    )
    for row in rows:
        distinct_count = len(set(groups[row[:3]]))
        assert abs(row[4] - distinct_count) <= max(2, 0.05 * distinct_count)


def frequent_payloads_approx(tables, rows):
    counts = Counter(envelope.payload for envelope in tables.envelopes)
    total = len(tables.envelopes)
    assert sorted(rows) == sorted(
        (payload, md5(payload), n) for payload, n in counts.items() if 1000 * n >= total
    )


def _assert_near_rank(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    allowed_error = len(sorted_values) * tolerance + 1
    assert min_rank <= max_rank
    assert (
        min_rank - allowed_error
        <= quantile * len(sorted_values)
        <= max_rank + allowed_error
    )


def repeat_interval_quantiles(tables, rows):
    intervals = defaultdict(list)
    for duplicates in group_by_key(
        tables.envelopes, lambda envelope: envelope.payload
    ).values():
        for previous, current in pairwise(
            sorted(duplicates, key=lambda e: (e.arrival_ts, e.envelope_id))
        ):
            intervals[current.feed].append(
                (current.arrival_ts - previous.arrival_ts) // MICROSECOND
            )
    expected = [
        (feed, pct, len(values))
        for feed, values in intervals.items()
        for pct in (50, 75, 90, 95, 99)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    for feed, pct, _, estimate in rows:
        _assert_near_rank(estimate, sorted(intervals[feed]), pct / 100, 1 / 100)


def delivery_delay_quantiles(tables, rows):
    by_day = group_by_key(tables.envelopes, lambda envelope: envelope.arrival_ts.date())
    assert sorted(row[0] for row in rows) == sorted(by_day)
    for day, n_records, n_over_gap, max_delay, *estimates in rows:
        delays = sorted(
            (envelope.delivered_at - envelope.arrival_ts) // MICROSECOND
            for envelope in by_day[day]
        )
        assert (n_records, n_over_gap, max_delay) == (
            len(delays),
            sum(delay >= 10**7 for delay in delays),
            delays[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            _assert_near_rank(estimate, delays, quantile, 1 / 200)


def seen_before_approx(tables, rows):
    expected = [
        (e.envelope_id, e.arrival_ts.date(), md5(e.payload)) for e in tables.envelopes
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    flags = {row[1:] for row in rows}
    assert len(flags) == len({flag[:2] for flag in flags})
    first_seen = {
        fingerprint: day for day, fingerprint, _ in sorted(flags, reverse=True)
    }
    assert all(
        flagged for day, fingerprint, flagged in flags if day > first_seen[fingerprint]
    )
    false_positive_days = [
        day
        for day, fingerprint, flagged in flags
        if flagged and day == first_seen[fingerprint]
    ]
    assert len(false_positive_days) <= 0.01 * len(first_seen) + 5
    assert min(first_seen.values(), default=None) not in false_positive_days


def _get_best_column(counts):
    (best_column, best_count), (_, second_count), _ = sorted(
        counts.items(), key=lambda item: -item[1]
    )
    return best_column if best_count > second_count else None


def _get_majority_column(votes):
    column, count = Counter(votes).most_common(1)[0]
    return column if 2 * count > len(votes) else None


def _count_column_values(rows):
    return Counter(
        (column, value)
        for row in rows
        for column, value in zip(COLUMNS, row[1:])
        if value
    )


def unknown_column_mapping(tables, rows):
    counts = _count_column_values(tables.target_rows)
    fields = defaultdict(set)
    for dead_letter in tables.dead_letters:
        for name, value in (
            rules.parse_json_as_strings(dead_letter.table_row) or {}
        ).items():
            if value and name.lower() not in ("source", "raw_line", *COLUMNS):
                fields[name.lower()].add(value)
    assert sorted(row[:2] for row in rows) == sorted(
        (field, len(values)) for field, values in fields.items()
    )
    for field, _, suggested, support in rows:
        majority_column = _get_majority_column(
            [
                _get_best_column({column: counts[column, value] for column in COLUMNS})
                for value in fields[field]
            ]
        )
        assert suggested in ([majority_column] if majority_column else COLUMNS)
        assert 1 / 3 <= support <= 1


def misplaced_column_detection(tables, rows):
    total_counts = _count_column_values(tables.target_rows)
    votes = defaultdict(list)
    for source, source_rows in group_by_key(
        tables.target_rows, lambda row: row.source
    ).items():
        source_counts = _count_column_values(source_rows)
        for column, value in source_counts if source is not None else ():
            votes[source, column].append(
                _get_best_column(
                    {
                        other: total_counts[other, value] - source_counts[other, value]
                        for other in COLUMNS
                    }
                )
            )
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(group_votes)) for group, group_votes in votes.items()
    )
    for source, column, _, predicted, misplaced in rows:
        majority_column = _get_majority_column(votes[source, column])
        assert predicted in ([majority_column] if majority_column else COLUMNS)
        assert misplaced == (predicted != column)
