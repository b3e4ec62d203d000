"""JSON records: parsing, routing, writing, deduplicating and repairing."""

from collections import Counter
from datetime import timedelta

from tests.model import rules
from tests.model.rules import (
    RoutingResult,
    by_arrival,
    group_by_key,
    md5,
    parse_json_as_strings,
    sessionize_by_payload,
    route_envelope,
    to_json,
)

PERMANENT_ERROR_REASONS = ("invalid", "invalidQuery", "notImplemented")


def stable_fingerprint(envelope):
    fields = parse_json_as_strings(envelope.payload)
    if fields is None:
        return md5(envelope.payload)
    return md5(
        to_json(
            {
                name: value
                for name, value in fields.items()
                if name not in ("sent_at", "source")
            }
        )
    )


def content_fingerprint(tables):
    return [
        (e.envelope_id, md5(e.payload), stable_fingerprint(e)) for e in tables.envelopes
    ]


def json_to_rows(tables):
    for envelope in tables.envelopes:
        if (fields := parse_json_as_strings(envelope.payload)) is None:
            yield envelope.envelope_id, None, None, "invalid_json"
        else:
            row = rules.stamped(fields, envelope.source)
            yield envelope.envelope_id, list(row), list(row.values()), None


def stamped_payloads(tables):
    for envelope in tables.envelopes:
        if (fields := parse_json_as_strings(envelope.payload)) is not None:
            yield envelope.envelope_id, to_json(
                rules.stamped(fields, envelope.source)
            ), fields.get("source")


def schema_route(tables):
    return [
        (envelope.envelope_id, *route_envelope(envelope))
        for envelope in tables.envelopes
    ]


def dead_letter_format(tables):
    return [(row[0], *row[-2:]) for row in schema_route(tables) if row[1] == "dead"]


def observe_rows(tables):
    dead_letters = dead_letter_format(tables)
    code_counts = Counter(reason.partition(":")[0] for _, _, reason in dead_letters)
    code_metrics = [
        code_counts[code]
        for code in ("invalid_json", "duplicate_field", "unknown_field")
    ]
    return [
        (
            len(dead_letters),
            *code_metrics,
            sum(len(text.encode()) for _, text, _ in dead_letters),
            len(dead_letters),
        )
    ]


def retry_safe_write(tables):
    for day, envelopes in group_by_key(
        tables.envelopes, lambda envelope: envelope.delivered_at.date()
    ).items():
        counts = Counter(route_envelope(envelope).outcome for envelope in envelopes)
        yield day, counts["loaded"], counts["dead"]


def append_existing(tables):
    columns = ("third", "fifth", "second", "first", "source")
    valid_envelopes = [
        envelope
        for envelope in tables.envelopes
        if route_envelope(envelope, columns).outcome == "loaded"
    ]
    rows = [
        rules.stamped(parse_json_as_strings(envelope.payload), envelope.source)
        for envelope in valid_envelopes
    ]
    return [
        rules.get_column_values(row, columns)
        for row in rows + [row._asdict() for row in tables.target_rows]
    ]


def formatted_write(tables):
    columns = ("origin", "surname", "town", "country")
    for row in tables.target_rows:
        person = {
            name: (value or "").strip(" ") or None for name, value in zip(columns, row)
        }
        if reason := rules.get_failure_reason(person, columns, columns[:3]):
            yield RoutingResult(
                "dead", table_row=to_json(person), failure_reason=reason
            )
        else:
            yield RoutingResult("loaded", *person.values())


def _has_permanent_error(attempt):
    return any(
        error and error["reason"] in PERMANENT_ERROR_REASONS
        for error in attempt.errors or []
    )


def _serialize_row(attempt):
    named_fields = [
        field for field in attempt.row_fields if field and field["name"] is not None
    ]
    return to_json({field["name"]: field["value"] for field in named_fields})


def _format_error(error):
    return ":".join(
        (error or {}).get(part) or "" for part in ("reason", "location", "message")
    )


def dead_letter_sink(tables):
    for attempts in group_by_key(
        filter(_has_permanent_error, tables.insert_errors), lambda row: row.insert_id
    ).values():
        first_attempt = min(attempts, key=lambda row: row.attempt)
        yield _serialize_row(first_attempt), "; ".join(
            map(_format_error, first_attempt.errors)
        )


def retry_transient_inserts(tables):
    for insert_id, attempts in group_by_key(
        tables.insert_errors, lambda row: row.insert_id
    ).items():
        if not any(map(_has_permanent_error, attempts)):
            last_attempt = max(attempts, key=lambda row: row.attempt)
            failure_times = [row.failed_at for row in attempts]
            count = len({row.attempt for row in attempts})
            yield insert_id, last_attempt.table_name, _serialize_row(
                last_attempt
            ), count, min(failure_times), max(failure_times)


def session_windows(tables):
    for session in sessionize_by_payload(tables.envelopes):
        start = session[0].arrival_ts
        end = session[-1].arrival_ts + timedelta(seconds=10)
        yield md5(session[0].payload), start, end, len(session), len(
            {envelope.source for envelope in session}
        )


def session_members(tables):
    for session in sessionize_by_payload(tables.envelopes):
        first = session[0]
        for row_number, envelope in enumerate(session, start=1):
            session_info = (
                md5(first.payload),
                first.arrival_ts,
                row_number,
                len(session),
            )
            yield envelope.envelope_id, *session_info, first.envelope_id, first.source


def session_sources(tables):
    for session in sessionize_by_payload(tables.envelopes):
        for source, envelopes in group_by_key(
            session, lambda envelope: envelope.source
        ).items():
            yield md5(session[0].payload), session[0].arrival_ts, source, len(
                envelopes
            ), envelopes[0].arrival_ts


def first_deliveries(tables):
    for payload, envelopes in group_by_key(
        tables.envelopes, lambda envelope: envelope.payload
    ).items():
        first = min(envelopes, key=by_arrival)
        yield md5(payload), first.envelope_id, first.source, first.arrival_ts, len(
            envelopes
        )


def session_dedup(tables):
    for first, *_ in sessionize_by_payload(tables.envelopes):
        yield first.envelope_id, first.source, first.arrival_ts, first.payload, md5(
            first.payload
        )


def session_dedup_excluding_fields(tables):
    for session in rules.sessionize(tables.envelopes, stable_fingerprint, by_arrival):
        yield session[0].envelope_id, session[0].payload, stable_fingerprint(
            session[0]
        ), len(session)


def _loadable_envelopes(tables):
    return [
        envelope
        for envelope in tables.envelopes
        if route_envelope(envelope).outcome == "loaded"
    ]


def _target_values(envelope):
    return route_envelope(envelope)[2:5]


def session_dedup_by_values(tables):
    for session in rules.sessionize(
        _loadable_envelopes(tables), _target_values, by_arrival
    ):
        first = session[0]
        yield first.envelope_id, first.source, *_target_values(first), len(
            session
        ), len({envelope.payload for envelope in session})


def session_dedup_stream(tables):
    on_time, rows, watermark = [], [], None
    for _, batch in sorted(
        group_by_key(
            tables.envelopes, lambda envelope: envelope.delivered_at.date()
        ).items()
    ):
        for envelope in batch:
            if watermark and envelope.arrival_ts < watermark:
                rows.append((envelope, "late", 1))
            else:
                on_time.append(envelope)
        watermark = max(envelope.arrival_ts for envelope in on_time)
    rows += [
        (session[0], "kept", len(session)) for session in sessionize_by_payload(on_time)
    ]
    return [
        (e.envelope_id, status, e.source, e.arrival_ts, md5(e.payload), session_size)
        for e, status, session_size in rows
    ]


def session_dedup_on_delivery(tables):
    def by_delivery(envelope):
        return envelope.delivered_at, envelope.source, envelope.envelope_id

    sessions = rules.sessionize(
        tables.envelopes, lambda envelope: envelope.payload, by_delivery
    )
    return [
        (first.envelope_id, first.source, first.delivered_at, md5(first.payload))
        for first, *_ in sessions
    ]


def dead_letter_redrive(tables):
    for dead_letter in tables.dead_letters:
        fields = parse_json_as_strings(dead_letter.table_row)
        pairs = [
            (name.lower(), value)
            for name, value in (fields or {}).items()
            if name.lower() != "sent_at"
        ]
        row = {"second" if name == "fifth" else name: value for name, value in pairs}
        if (
            fields is not None
            and len(row) == len(pairs)
            and set(row) <= set(rules.TARGET)
        ):
            yield RoutingResult("loaded", **row)
        else:
            yield RoutingResult("dead", **dead_letter._asdict())


def target_replay_cleanup(tables):
    return [(*row, count - 1) for row, count in Counter(tables.target_rows).items()]


def reload_changed_files(tables):
    uploads = sorted(
        (u for u in tables.landing_files if u.content),
        key=lambda u: (u.uploaded_at, u.upload_id),
    )
    latest_content = {
        rules.get_file_name(upload.path): upload.content for upload in uploads
    }
    for source, existing_rows in group_by_key(
        tables.target_rows, lambda row: row.source
    ).items():
        unique_lines = {
            to_json(line.members): line
            for line in rules.parse_file(latest_content.get(source, b""))
        }
        routed_rows = [rules.route_line(line, source) for line in unique_lines.values()]
        reloaded_rows = [
            (*row[1:5], True) for row in routed_rows if row.outcome == "loaded"
        ]
        yield from reloaded_rows or [(*row, False) for row in existing_rows]


def append_new_records(tables):
    existing_values = {row[1:] for row in tables.target_rows}
    for values, envelopes in group_by_key(
        _loadable_envelopes(tables), _target_values
    ).items():
        if values not in existing_values:
            first = min(envelopes, key=by_arrival)
            yield first.envelope_id, first.source, *values


def retract_released_files(tables):
    locks = {
        lock.lock_name: lock for lock in tables.file_claims if lock.claim_dir == "main"
    }

    def get_lock(source):
        return (
            None if source is None else locks.get(f"{rules.get_file_stem(source)}.lock")
        )

    for row in tables.target_rows:
        if not (lock := get_lock(row.source)) or lock.held:
            yield "loaded", lock and lock.claimed_at.date(), *row, None, None
    for dead_letter in tables.dead_letters:
        if (
            not (lock := get_lock(rules.extract_source(dead_letter.table_row)))
            or lock.held
        ):
            yield "dead", *[None] * 5, *dead_letter
