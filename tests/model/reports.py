"""Reference implementations of the exact, deterministic reports."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

from tests.model import rules
from tests.model.jobs import ingest_stream
from tests.model.rules import (
    admit_uploads,
    group_by_key,
    hour_of,
    get_file_key,
    get_file_name,
    parse_file,
    poll_of,
    get_file_stem,
)


def most_frequent(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def file_load_report(tables):
    admitted_ids = {
        upload.upload_id for upload in admit_uploads(tables.landing_files).values()
    }
    rows_by_source = group_by_key(ingest_stream(tables), lambda row: row.source)
    for upload in tables.landing_files:
        source, line_count = get_file_name(upload.path), len(parse_file(upload.content))
        if upload.upload_id not in admitted_ids:
            yield upload.upload_id, source, (
                "skipped" if upload.content else "empty"
            ), line_count, 0, 0, 0, 0
            continue
        reasons = [row.failure_reason for row in rows_by_source[source]]
        loaded_count = reasons.count(None)
        unparsed_count = reasons.count("short_row") + reasons.count("invalid_utf8")
        counts = (
            loaded_count,
            unparsed_count,
            len(reasons) - loaded_count - unparsed_count,
            line_count - len(reasons),
        )
        yield upload.upload_id, source, "admitted", line_count, *counts


def header_drift(tables):
    uploads = sorted(
        tables.landing_files, key=lambda upload: (upload.uploaded_at, upload.upload_id)
    )
    readable_uploads = [
        upload for upload in uploads if rules.parse_header(upload.content) is not None
    ]
    for feed, feed_uploads in group_by_key(
        readable_uploads, lambda u: u.path.split("/")[0] if "/" in u.path else ""
    ).items():
        for pair in pairwise(feed_uploads):
            old, new = (
                list(
                    dict.fromkeys(
                        rules.get_column_positions(rules.parse_header(u.content))
                    )
                )
                for u in pair
            )
            if old != new:
                old, new = [name.lower() for name in old], [
                    name.lower() for name in new
                ]
                added = sorted(set(new) - set(old))
                removed = sorted(set(old) - set(new))
                drift_type = (
                    "columns" if added or removed else "case" if old == new else "order"
                )
                yield pair[1].upload_id, feed, pair[
                    0
                ].upload_id, added, removed, drift_type


def split_damage_audit(tables):
    for upload in tables.landing_files:
        if (header := rules.parse_header(upload.content)) is None:
            continue
        rows = [
            line.text.split(",")
            for line in parse_file(upload.content)
            if not line.failure
        ]
        truncated_count = sum(
            any(values[len(rules.get_column_positions(header)) :]) for values in rows
        )
        unbalanced_quote_count = sum(
            any(value.count('"') % 2 for value in values) for values in rows
        )
        delimiter = max(";|\t", key=header.count)
        delimiter = delimiter if delimiter in header and "," not in header else None
        if truncated_count or unbalanced_quote_count or delimiter:
            yield upload.upload_id, len(
                rows
            ), truncated_count, unbalanced_quote_count, delimiter


def skipped_upload_audit(tables):
    def get_payloads(upload):
        return {
            rules.to_json(line.members)
            for line in parse_file(upload.content)
            if not line.failure
        }

    admitted_by_key = admit_uploads(tables.landing_files)
    for upload in tables.landing_files:
        if (
            upload.content
            and (admitted := admitted_by_key[get_file_key(upload)]) != upload
        ):
            same_name = get_file_name(upload.path) == get_file_name(admitted.path)
            cause = (
                "same_path"
                if upload.path == admitted.path
                else "same_name" if same_name else "same_stem"
            )
            missing_count = len(get_payloads(upload) - get_payloads(admitted))
            yield upload.upload_id, get_file_key(
                upload
            ), admitted.upload_id, cause, upload.content == admitted.content, missing_count


def identical_files(tables):
    for content, uploads in group_by_key(
        admit_uploads(tables.landing_files).values(), lambda upload: upload.content
    ).items():
        original, *duplicates = sorted(
            uploads, key=lambda upload: (poll_of(upload), get_file_name(upload.path))
        )
        for duplicate in duplicates:
            is_deduplicated = any(
                poll_of(u) == poll_of(duplicate)
                and get_file_name(u.path) < get_file_name(duplicate.path)
                for u in uploads
            )
            lag_seconds = int((poll_of(duplicate) - poll_of(original)).total_seconds())
            yield duplicate.upload_id, original.upload_id, rules.md5(content), len(
                content
            ), lag_seconds, not is_deduplicated


def claim_reconciliation(tables):
    def count_by_stem(sources):
        return Counter(
            get_file_stem(source) for source in sources if source is not None
        )

    locks = rules.get_lock_states(tables.file_claims)
    loaded_counts = count_by_stem(row.source for row in tables.target_rows)
    dead_letter_counts = count_by_stem(
        rules.extract_source(dead_letter.table_row)
        for dead_letter in tables.dead_letters
    )
    upload_counts = count_by_stem(
        get_file_name(upload.path) for upload in tables.landing_files if upload.content
    )
    for key in {*locks, *loaded_counts, *dead_letter_counts, *upload_counts}:
        statuses = (
            ("unclaimed", "done")
            if loaded_counts[key] or dead_letter_counts[key]
            else ("pending", "lost")
        )
        yield key, key in locks, loaded_counts[key], dead_letter_counts[
            key
        ], upload_counts[key], statuses[key in locks]


def claim_ledger_compaction(tables):
    for name, locks in group_by_key(
        tables.file_claims, lambda lock: lock.lock_name
    ).items():
        if name.endswith(".lock"):
            claim_times = [lock.claimed_at for lock in locks]
            latest = min(
                (lock for lock in locks if lock.claimed_at == max(claim_times)),
                key=lambda lock: lock.claim_dir,
            )
            yield name.removesuffix(".lock"), len(locks), min(claim_times), max(
                claim_times
            ), latest.claim_dir, bool(latest.held)


def dead_letter_summary(tables):
    failures = []
    for dead_letter in tables.dead_letters:
        code, colon, fields = dead_letter.failure_reason.partition(":")
        failures += [
            (code, field, dead_letter.table_row)
            for field in (set(fields.split(",")) if colon else [None])
        ]
    for key, group in group_by_key(failures, lambda failure: failure[:2]).items():
        payloads = [failure[2] for failure in group]
        sources = [rules.extract_source(payload) for payload in payloads]
        yield *key, len(payloads), len(set(payloads)), len(
            set(sources) - {None}
        ), most_frequent(sources)


def schema_widening_plan(tables):
    reasons = [
        dead_letter.failure_reason.partition(":") for dead_letter in tables.dead_letters
    ]
    unknown_field_sets = [
        set(names.split(","))
        for code, colon, names in reasons
        if code + colon == "unknown_field:"
    ]
    total, step = len(unknown_field_sets), 0
    while unknown_field_sets:
        field_counts = Counter(name for names in unknown_field_sets for name in names)
        recoverable_counts = Counter(
            name for names in unknown_field_sets if len(names) == 1 for name in names
        )
        _, _, best_field = min(
            (-recoverable_counts[name], -field_counts[name], name)
            for name in field_counts
        )
        unknown_field_sets, step = [
            names - {best_field}
            for names in unknown_field_sets
            if names != {best_field}
        ], step + 1
        yield step, best_field, recoverable_counts[best_field], total - len(
            unknown_field_sets
        ), len(unknown_field_sets)


def target_column_profile(tables):
    for column in rules.TARGET:
        values = [getattr(row, column) for row in tables.target_rows]
        non_null_values = [value for value in values if value is not None]
        mode = most_frequent(non_null_values)
        yield (
            *(column, len(values), values.count(None), values.count("")),
            sum(value != value.strip(" ") for value in non_null_values),
            sum(not value.isascii() for value in non_null_values),
            *(
                len(set(non_null_values)),
                max(map(len, non_null_values), default=None),
                mode,
                non_null_values.count(mode),
            ),
        )


def schema_compatibility(tables):
    for table, schema in rules.get_table_schemas(tables.table_schemas).items():
        results = [
            (
                envelope.feed,
                rules.route_envelope(envelope, *schema).failure_reason or "ok",
                envelope.source,
            )
            for envelope in tables.envelopes
        ]
        for key, group in group_by_key(results, lambda result: result[:2]).items():
            yield table, *key, len(group), len(set(group))


def reject_rate_monitor(tables):
    for key, envelopes in group_by_key(
        tables.envelopes, lambda e: (e.feed, hour_of(e.arrival_ts))
    ).items():
        reasons = [
            rules.route_envelope(envelope).failure_reason for envelope in envelopes
        ]
        rejected_count = len(reasons) - reasons.count(None)
        yield *key, len(reasons), rejected_count, rejected_count / len(
            reasons
        ), most_frequent(reasons)


def dedup_gap_sweep(tables):
    for gap in (1, 5, 10, 30, 60, 300, 3600, 86400):
        sessions = rules.sessionize_by_payload(tables.envelopes, gap)
        multi_source_count = sum(
            len({envelope.source for envelope in session}) > 1 for session in sessions
        )
        yield gap, len(sessions), len(tables.envelopes) - len(
            sessions
        ), multi_source_count, max(map(len, sessions), default=0)


def open_session_peak(tables):
    sessions = rules.sessionize_by_payload(tables.envelopes)
    starts = Counter(session[0].arrival_ts for session in sessions)
    ends = Counter(
        session[-1].arrival_ts + timedelta(seconds=10) for session in sessions
    )
    starts_by_hour = Counter(map(hour_of, starts.elements()))
    peaks, open_count = {}, 0
    for timestamp in sorted({*starts, *ends, *starts_by_hour}):
        open_count += starts[timestamp] - ends[timestamp]
        if open_count > peaks.get(hour_of(timestamp), [0])[0]:
            peaks[hour_of(timestamp)] = open_count, timestamp
    return [(hour, count, *peaks[hour]) for hour, count in starts_by_hour.items()]


def source_overlap_pairs(tables):
    sources_per_payload = [
        {e.source for e in group}
        for group in group_by_key(tables.envelopes, lambda e: e.payload).values()
    ]
    sources_per_payload = [
        sorted(sources) for sources in sources_per_payload if len(sources) <= 20
    ]
    payload_counts = Counter(
        source for sources in sources_per_payload for source in sources
    )
    for (a, b), overlap in Counter(
        pair for sources in sources_per_payload for pair in combinations(sources, 2)
    ).items():
        if overlap >= 3 and 2 * overlap >= min(payload_counts[a], payload_counts[b]):
            yield a, b, payload_counts[a], payload_counts[b], overlap, overlap / min(
                payload_counts[a], payload_counts[b]
            )


def resend_families(tables):
    by_source = group_by_key(tables.envelopes, lambda envelope: envelope.source)
    first_seen = {
        source: min(envelope.arrival_ts for envelope in group)
        for source, group in by_source.items()
    }
    components = {source: {source} for source in by_source}
    for a, b, *_ in source_overlap_pairs(tables):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    for source, component in components.items():
        yield source, min(component), len(component), min(
            component, key=lambda node: (first_seen[node], node)
        )
