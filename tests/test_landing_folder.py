"""Tests for ingesting files from a landing folder on disk. The corrupt files are synthetic."""

import bz2
import gzip
import logging
import os
import random
import time
import tracemalloc
import zlib
from functools import partial

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit, timestamp_seconds

from quayside import IngestJob
from quayside.audits.landing import get_landing_status
from quayside.operators import unpacking
from quayside.options import InputFormat, InvalidOptions
from quayside.plans.drills import CrashPlan, run_with_restarts
from quayside.plans.workspace import read_outcomes
from quayside.sinks.quarantine import quarantine_table
from quayside.sources.folder import LandingFolder
from tests.model import jobs
from tests.support import assert_same_rows, list_files, load_tables

COMPRESSORS = {
    ".gz": partial(gzip.compress, compresslevel=1),
    ".bz2": partial(bz2.compress, compresslevel=1),
    ".deflate": partial(zlib.compress, level=1),
    ".zst": zstandard.compress,
}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder


@pytest.fixture
def make_job(spark, workspace, landing):
    workspace.create_target()

    def _make_job(source_settings=None, glob="", **settings):
        options = workspace.options(
            f"{landing}/{glob}", input_format=InputFormat.FOLDER, **settings
        )
        return IngestJob(
            spark,
            options,
            source=LandingFolder(spark, options, **source_settings or {}),
        )

    return _make_job


def place(landing, path, content):
    """Write a file to the landing folder atomically to simulate a completed upload."""
    staging_path = landing.parent / "upload"
    staging_path.write_bytes(content)
    (landing / path).parent.mkdir(parents=True, exist_ok=True)
    staging_path.replace(landing / path)


def loaded(job):
    return job.sink.target.read().select("source", "first")


def fixed_clock_options(epoch_seconds):
    return {"clock": lambda: timestamp_seconds(lit(epoch_seconds))}


def test_each_file_name_is_ingested_once_regardless_of_age_or_rewrites(
    make_job, landing
):
    place(landing, "x/a.csv", b"first\noriginal\n")
    place(landing, "x/notes.md", b"first\noutside the glob\n")
    make_job(path_glob="*/*.???").catch_up()
    for path in ("x/a.csv", "y/a.csv", "x/a.txt", "x/old.csv"):
        place(landing, path, b"first\nlater\n")
    os.utime(landing / "x/old.csv", (1, 1))
    job = make_job(path_glob="*/*.???")
    job.catch_up()
    assert_same_rows(loaded(job), [("a.csv", "original"), ("old.csv", "later")])


def test_deduplicates_across_polls_within_session_gap(make_job, landing):
    for second in (0, 9, 19):
        place(landing, f"at-{second}.csv", b"first\nx\n")
        job = make_job(fixed_clock_options(second))
        job.catch_up()
    assert_same_rows(loaded(job), [("at-0.csv", "x"), ("at-19.csv", "x")])


def test_poll_records_are_cached_once(spark, make_job, landing, monkeypatch):
    place(landing, "a.csv", b"first\nx\nx\n")
    dataframe_cls = type(spark.range(0))
    cached_column_sets = []
    original_persist = dataframe_cls.persist

    def persist_spy(df):
        cached_column_sets.append(set(df.columns))
        return original_persist(df)

    monkeypatch.setattr(dataframe_cls, "persist", persist_spy)
    job = make_job()
    job.catch_up()
    assert_same_rows(loaded(job), [("a.csv", "x")])
    assert (
        len([columns for columns in cached_column_sets if columns & {"kept", "row"}])
        == 1
    )


def test_dedup_state_tracks_rejected_empty_and_duplicate_records_but_not_malformed_lines(
    make_job, landing
):
    seconds = (0, 9, 18)
    for second in seconds:
        place(landing, f"a{second}.csv", b"first,second\nx,y\nx,y\n,\n\n\xff\n")
        place(landing, f"b{second}.csv", b"fifth\nz\n")
        job = make_job(fixed_clock_options(second))
        job.catch_up()
    deduplicated = [
        ("a0.csv", "x", None),
        ("a0.csv", "", None),
        ("b0.csv", None, "unknown_field:fifth"),
    ]
    malformed = [
        (f"a{second}.csv", None, reason)
        for second in seconds
        for reason in ("short_row", "invalid_utf8")
    ]
    assert_same_rows(
        read_outcomes(job.sink).select("source", "first", "failure_reason"),
        deduplicated + malformed,
    )


def test_reads_compressed_files_and_quarantines_corrupt_ones(spark, make_job, landing):
    place(landing, "a.csv.gz", gzip.compress(b"first\npacked\n"))
    place(landing, "b.csv.gz", gzip.compress(b"first\ncut short\n")[:-4])
    place(landing, "c.csv", b"first\nplain\n")
    job = make_job()
    job.catch_up()
    assert_same_rows(loaded(job), [("a.csv.gz", "packed"), ("c.csv", "plain")])
    assert_same_rows(
        quarantine_table(spark, job.options.quarantine_name).read().select("path"),
        [("b.csv.gz",)],
    )
    assert_same_rows(job.ledger.claims().select("file_key"), [("a.csv",), ("c",)])


def test_backfill_ingests_file_repaired_in_place(make_job, landing):
    job = make_job()
    compressed = gzip.compress(b"first\nrepaired\n")
    place(landing, "a.csv.gz", compressed[:-4])
    job.catch_up()
    place(landing, "a.csv.gz", compressed)
    job.backfill()
    assert_same_rows(loaded(job), [("a.csv.gz", "repaired")])


def test_corrupt_files_of_any_codec_and_size_are_quarantined_once_while_valid_files_load(
    spark, make_job, landing
):
    corrupt_files = []
    for extension, compress in COMPRESSORS.items():
        place(
            landing,
            f"sound{extension}.csv{extension}",
            compress(f"first\n{extension}\n".encode()),
        )
        for size in (100, 9 * 2**20):
            corrupt_files.append((f"cut-{size}{extension}",))
            place(landing, *corrupt_files[-1], compress(random.randbytes(size))[:-9])
    job = make_job()
    assert len(job.catch_up()) == 1 and job.catch_up() == []
    assert_same_rows(
        loaded(job).select("first"), [(extension,) for extension in COMPRESSORS]
    )
    assert_same_rows(
        quarantine_table(spark, job.options.quarantine_name).read().select("path"),
        corrupt_files,
    )


def test_previously_empty_or_corrupt_files_are_retried(make_job, landing):
    job = make_job(glob="*.csv*")
    compressed = gzip.compress(b"first\nrepaired\n")
    for path, content in {
        "a.csv": b"",
        "b.csv.gz": compressed[:-4],
        "c.txt": b"first\nc\n",
    }.items():
        place(landing, path, content)
    job.catch_up()
    place(landing, "a.csv2", b"first\nhigher path\n")
    expected = {
        "a.csv": "empty",
        "a.csv2": "pending",
        "b.csv.gz": "damaged",
        "c.txt": "unmatched",
    }
    assert_same_rows(
        get_landing_status(job.source, job.ledger).select("path", "status"),
        expected.items(),
    )

    place(landing, "a.csv", b"first\nfilled\n")
    place(landing, "b.csv.gz", compressed)
    job.catch_up()
    assert_same_rows(loaded(job), [("a.csv", "filled"), ("b.csv.gz", "repaired")])
    expected |= {"a.csv": "admitted", "a.csv2": "claimed", "b.csv.gz": "admitted"}
    assert_same_rows(
        get_landing_status(job.source, job.ledger).select("path", "status"),
        expected.items(),
    )


def test_claimed_and_unmatched_files_are_never_opened(make_job, landing, monkeypatch):
    place(landing, "x/old.gz", gzip.compress(b"first\nold\n"))
    make_job().catch_up()
    for path in ("x/new.csv", "x/old.csv", "y/elsewhere.gz", "x/too/deep.gz"):
        place(landing, path, b"first\nnew\n")
    opened_paths = []
    original_read_files = unpacking._read_files

    def read_files_spy(files_df, *args):
        opened_paths.extend(row.path for row in files_df.collect())
        return original_read_files(files_df, *args)

    monkeypatch.setattr(unpacking, "_read_files", read_files_spy)
    job = make_job(glob="x*/*", job_name="fresh")
    job.catch_up()
    claim_files = list_files(job.options.claim_dir)
    assert job.catch_up() == [] and list_files(job.options.claim_dir) == claim_files
    assert opened_paths == ["x/new.csv"]


def test_rejects_glob_in_both_input_path_and_path_glob(make_job):
    with pytest.raises(InvalidOptions, match="not in both"):
        make_job(glob="*/*", path_glob="*.csv")


@pytest.mark.parametrize("extension", COMPRESSORS)
def test_highly_compressed_file_is_decompressed_in_bounded_memory(extension):
    size = 160 * 2**20
    codec = unpacking.CODECS_BY_EXTENSION[extension]
    reader = pa.BufferReader(COMPRESSORS[extension](b"\n" * size))
    tracemalloc.start()
    try:
        num_lines = sum(
            len(chunk) - 1
            for _, chunk in unpacking._read_splits(
                unpacking.PIECE_BYTES, reader, {"codec": codec}
            )
        )
        assert num_lines == size - 1 and tracemalloc.get_traced_memory()[1] < size / 4
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("shared_claims", [False, True])
def test_poll_completes_after_crash_at_any_write(
    spark, make_job, landing, shared_claims
):
    place(landing, "a.csv", b"first,second\nx,y\nx,y\nshort\n")
    job = make_job(shared_claims=shared_claims)
    crash_plan = CrashPlan("target", "dead letters", "claims")
    run_with_restarts(spark, job.options, crash_plan)
    assert not crash_plan.pending and job.catch_up() == []
    assert_same_rows(
        read_outcomes(job.sink).select("outcome"), [("loaded",), ("dead",)]
    )


def test_reading_in_blocks_matches_model(make_job, landing, awkward_dir):
    tables = load_tables(awkward_dir)
    for upload in sorted(
        tables.landing_files, key=lambda upload: (upload.uploaded_at, upload.upload_id)
    ):
        if upload.content:
            place(landing, upload.path, upload.content)
    job = make_job({"block_bytes": 10})
    job.backfill()
    assert_same_rows(read_outcomes(job.sink), jobs.ingest_backfill(tables))


def test_header_applies_to_all_blocks_of_large_file(make_job, landing):
    values = [f"välue {number}" for number in range(3000)] + ["first"]
    place(landing, "large.csv", "\r\n".join(["first", *values]).encode())
    place(landing, "packed.csv.gz", gzip.compress(b"first\n" + b"packed\n" * 400_000))
    job = make_job({"block_bytes": 333})
    job.catch_up()
    assert_same_rows(
        loaded(job),
        [("packed.csv.gz", "packed"), *(("large.csv", value) for value in values)],
    )


@pytest.mark.parametrize("run", [IngestJob.catch_up, IngestJob.backfill])
def test_hidden_files_are_skipped_only_when_configured(make_job, landing, run, caplog):
    paths = {
        "a.csv": "a.csv",
        "_b.csv": "_b.csv",
        "d.csv": ".c/d.csv",
        ".e.crc": ".e.crc",
    }
    for path in paths.values():
        place(landing, path, f"first\n{path}\n".encode())
    place(landing, "_SUCCESS", b"")
    job = make_job(skip_hidden=True)
    with caplog.at_level(logging.INFO, "quayside"):
        run(job)
    assert "leaving out 3 hidden files" in caplog.text
    assert_same_rows(loaded(job), [("a.csv", "a.csv")])
    run(make_job())
    assert_same_rows(loaded(job), paths.items())


def test_streaming_query_ingests_files_as_they_arrive(make_job, landing):
    job = make_job(poll_seconds=1, gap_seconds=3600)
    query = job.start()
    try:
        for expected_claims, name in enumerate("ab", start=1):
            place(landing, f"{name}.csv", f"first\nboth\n{name}\n".encode())
            deadline = time.monotonic() + 120
            while (
                job.ledger.claims().count() < expected_claims
                and time.monotonic() < deadline
            ):
                query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_same_rows(loaded(job), [("a.csv", "both"), ("a.csv", "a"), ("b.csv", "b")])
