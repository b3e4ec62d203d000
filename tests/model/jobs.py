"""Reference implementations of the ingestion job and its stages."""

import bz2
import gzip
import zlib
from collections import Counter, namedtuple

import zstandard

from tests.model import rules
from tests.model.rules import (
    RoutingResult,
    admit_uploads,
    group_by_key,
    get_file_key,
    md5,
    get_file_name,
    parse_file,
    poll_of,
    get_file_stem,
    to_json,
)

Upload = namedtuple("Upload", "upload_id path uploaded_at content")


def ingest(admitted, poll=poll_of, parse=parse_file, gap_seconds=10, schema=()):
    lines = [
        (poll(upload), get_file_name(upload.path), line)
        for upload in admitted
        for line in parse(upload.content)
    ]
    parsed = [entry for entry in lines if not entry[2].failure]
    sessions = rules.sessionize(
        parsed,
        lambda entry: to_json(entry[2].members),
        lambda entry: entry[:2],
        gap_seconds,
    )
    output_lines = [session[0] for session in sessions] + [
        entry for entry in lines if entry[2].failure
    ]
    return [rules.route_line(line, source, *schema) for _, source, line in output_lines]


def count_by_stem(results):
    return Counter((get_file_stem(row.source), row.outcome) for row in results)


def ingest_stream(tables):
    return ingest(admit_uploads(tables.landing_files).values())


def ingest_pipeline(tables):
    counts = Counter(
        (row.source, row.outcome, row.failure_reason) for row in ingest_stream(tables)
    )
    return [(*group, count) for group, count in counts.items()]


def ingest_backfill(tables):
    def get_fixed_poll_time(_):
        return rules.EPOCH

    return ingest(
        admit_uploads(tables.landing_files, poll=get_fixed_poll_time).values(),
        get_fixed_poll_time,
    )


def ingest_resume(tables):
    return [
        *(RoutingResult("loaded", *row) for row in tables.target_rows),
        *(
            RoutingResult("dead", **dead_letter._asdict())
            for dead_letter in tables.dead_letters
        ),
        *(
            row._replace(source=None) if row.outcome == "dead" else row
            for row in ingest(
                admit_uploads(
                    tables.landing_files, rules.get_locked_keys(tables.file_claims)
                ).values()
            )
        ),
    ]


def ingest_large_files(tables):
    def parse(lines):
        header = lines[1] and lines[1].removeprefix("\ufeff")
        return [
            rules.parse_line(header, line_no, line, line)
            for line_no, line in lines.items()
            if line_no > 1
        ]

    lines_by_file = group_by_key(tables.bulk_lines, lambda row: row.file_id)
    uploads = [
        Upload(
            row.file_id,
            row.path,
            row.uploaded_at,
            {line.line_no: line.line for line in lines_by_file[row.file_id]},
        )
        for row in set(tables.bulk_lines)
        if row.line_no == 1
    ]
    return ingest(admit_uploads(uploads).values(), parse=parse)


def _make_multistream_decompressor(decompressor_factory):
    def decompress(content):
        decompressor = decompressor_factory()
        data = decompressor.decompress(content)
        if not decompressor.eof:
            raise EOFError
        return data + (
            decompress(decompressor.unused_data) if decompressor.unused_data else b""
        )

    return decompress


CODECS = {
    ".gz": ("gzip", gzip.decompress),
    ".bz2": ("bzip2", _make_multistream_decompressor(bz2.BZ2Decompressor)),
    ".deflate": ("deflate", _make_multistream_decompressor(zlib.decompressobj)),
    ".zst": (
        "zstd",
        _make_multistream_decompressor(
            lambda: zstandard.ZstdDecompressor().decompressobj()
        ),
    ),
    "": ("none", bytes),
}


def decompress_upload(upload):
    codec, decompress = next(
        codec for suffix, codec in CODECS.items() if upload.path.endswith(suffix)
    )
    try:
        return codec, upload.content and decompress(upload.content)
    except (OSError, EOFError, zlib.error, zstandard.ZstdError):
        return codec, None


def file_read(tables):
    for upload in tables.packed_files:
        codec, raw = decompress_upload(upload)
        stats = (
            (None, None, None)
            if raw is None
            else (len(raw), md5(raw), len(rules.split_lines(raw)))
        )
        yield upload.upload_id, codec, raw is None, *stats


def ingest_compressed_files(tables):
    by_corrupt_flag = group_by_key(
        tables.packed_files, lambda upload: decompress_upload(upload)[1] is None
    )
    admitted = [
        upload._replace(content=decompress_upload(upload)[1])
        for upload in admit_uploads(by_corrupt_flag[False]).values()
    ]
    return ingest(admitted) + [
        RoutingResult("damaged", get_file_name(upload.path))
        for upload in by_corrupt_flag[True]
    ]


def ingest_envelope_stream(tables):
    return [
        rules.route_envelope(session[0])
        for session in rules.sessionize_by_payload(tables.envelopes)
    ]


def ingest_crash_restart(tables):
    counts = count_by_stem(ingest_stream(tables))
    return [
        (key, u.path, counts[key, "loaded"], counts[key, "dead"])
        for key, u in admit_uploads(tables.landing_files).items()
    ]


def ingest_replay_all(tables):
    return [(run_no, *row) for row in ingest_stream(tables) for run_no in (1, 3)]


def ingest_replay_released(tables):
    released_keys = {
        key
        for key, held in rules.get_lock_states(tables.file_claims).items()
        if not held
    }
    admitted = admit_uploads(
        [
            upload
            for upload in tables.landing_files
            if get_file_key(upload) in released_keys
        ]
    )
    counts = count_by_stem(ingest(admitted.values()))
    existing_counts = Counter(
        get_file_stem(row.source)
        for row in tables.target_rows
        if row.source is not None
    )
    for key in released_keys:
        upload_id = admitted[key].upload_id if key in admitted else None
        n_loaded = counts[key, "loaded"]
        yield key, upload_id, existing_counts[key], n_loaded, counts[
            key, "dead"
        ], existing_counts[key] + n_loaded


def shared_claims(tables, claim_owners):
    """Yield the expected rows for two jobs sharing a claim store, given which job claimed each file stem."""
    for job, uploads in group_by_key(
        admit_uploads(tables.landing_files).values(),
        lambda upload: claim_owners[get_file_key(upload)],
    ).items():
        counts = count_by_stem(ingest(uploads))
        for upload in uploads:
            key = get_file_key(upload)
            n_lines = len(parse_file(upload.content))
            n_loaded = counts[key, "loaded"]
            n_dead_letters = counts[key, "dead"]
            yield key, upload.upload_id, n_lines, job, n_loaded, n_dead_letters, n_lines - n_loaded - n_dead_letters


def _simulate_job(tables, job):
    poll_seconds = 30 if job.poll_seconds is None else job.poll_seconds
    gap_seconds = 10 if job.gap_seconds is None else job.gap_seconds
    delimiter = "," if job.field_delimiter is None else job.field_delimiter
    schema = rules.get_table_schemas(tables.table_schemas).get(job.output_table)
    if poll_seconds < 1 or gap_seconds < 1 or not delimiter:
        return "bad_options", 0, 0, 0, 0
    if schema is None:
        return "missing_target", 0, 0, 0, 0

    def get_poll_time(upload):
        return poll_of(upload, poll_seconds)

    matching = [
        upload
        for upload in tables.landing_files
        if rules.glob_matches(job.input_glob, upload.path)
    ]
    admitted = admit_uploads(
        matching,
        rules.get_locked_keys(tables.file_claims, job.claim_dir),
        get_poll_time,
    ).values()
    results = ingest(
        admitted,
        get_poll_time,
        lambda content: parse_file(content, delimiter),
        gap_seconds,
        schema,
    )
    counts = Counter(row.outcome for row in results)
    n_lines = sum(len(parse_file(upload.content)) for upload in admitted)
    return "ok", len(admitted), counts["loaded"], counts["dead"], n_lines - len(results)


def ingest_configured_jobs(tables):
    return [(job.job_name, *_simulate_job(tables, job)) for job in tables.job_options]


def file_once(tables):
    admitted = admit_uploads(
        tables.landing_files, rules.get_locked_keys(tables.file_claims)
    )
    return [
        (key, upload.upload_id, upload.path, poll_of(upload))
        for key, upload in admitted.items()
    ]


def file_replay(tables):
    locks = rules.get_lock_states(tables.file_claims)
    replay_methods = {None: "next_poll", False: "relaunch", True: "new_claim_dir"}
    for key, upload in admit_uploads(tables.landing_files).items():
        yield key, upload.upload_id, upload.path, len(upload.content), replay_methods[
            locks.get(key)
        ]


def file_watch(tables):
    matching = [
        u
        for u in tables.landing_files
        if u.content and rules.glob_matches("*/*/*.csv", u.path)
    ]
    for path, uploads in group_by_key(matching, lambda upload: upload.path).items():
        first_poll = min(map(poll_of, uploads))
        latest = max(
            (u for u in uploads if u.uploaded_at <= first_poll),
            key=lambda u: (u.uploaded_at, u.upload_id),
        )
        yield path, first_poll, len(latest.content)


def _parse_all_lines(tables):
    return [
        (upload, line)
        for upload in tables.landing_files
        for line in parse_file(upload.content)
    ]


def csv_header_scan(tables):
    for upload, line in _parse_all_lines(tables):
        if line.failure:
            yield upload.upload_id, line.number, None, None, line.text, line.failure
        else:
            yield upload.upload_id, line.number, list(line.members), list(
                line.members.values()
            ), None, None


def records_to_json(tables):
    for upload, line in _parse_all_lines(tables):
        if not line.failure:
            payload = to_json(line.members)
            yield upload.upload_id, line.number, get_file_name(
                upload.path
            ), payload, md5(payload)


def lineage_envelope(tables):
    for upload, line in _parse_all_lines(tables):
        payload = line.text if line.failure else to_json(line.members)
        yield upload.upload_id, line.number, get_file_name(
            upload.path
        ), payload, line.failure
