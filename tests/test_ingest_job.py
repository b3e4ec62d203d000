"""Tests for the ingestion job across polls, restarts, crashes and replays."""

import dataclasses
import logging
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from quayside import IngestJob, IngestOptions
from quayside.concurrency import run_concurrently
from quayside.options import FileIdentity, InputFormat, InvalidOptions
from quayside.plans.drills import (
    CrashingTable,
    CrashPlan,
    ObjectStorePath,
    InjectedCrash,
    run_with_restarts,
)
from quayside.plans.workspace import read_outcomes
from quayside.session import overriding
from quayside.sinks.failsafe import FailSafeSink
from quayside.sinks.tables import MissingTable, ParquetTable
from quayside.storage.claims import ClaimLedger
from tests import awkward
from tests.model import jobs, rules
from tests.support import (
    ParquetLog,
    assert_same_rows,
    list_files,
    load_tables,
    get_physical_plan,
)


@pytest.fixture
def log(tmp_path):
    return ParquetLog(tmp_path / "uploads", "landing_files")


@pytest.fixture
def sink(workspace):
    return FailSafeSink(workspace.create_target(), workspace.create_dead_letters())


def loaded(sink):
    return sink.target.read().select("source", "first")


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("poll_seconds", 0),
        ("gap_seconds", -1),
        ("delimiter", ""),
        ("job_name", "../x"),
        ("max_batch_bytes", 0),
    ],
)
def test_rejects_invalid_options(name, value):
    with pytest.raises(InvalidOptions, match=name):
        dataclasses.replace(
            IngestOptions("landing", "claims", "target", "dead"), **{name: value}
        )


def test_missing_target_table_raises_without_side_effects(spark, workspace, log):
    options = workspace.options(log.path)
    with pytest.raises(MissingTable):
        IngestJob(spark, options)
    assert not spark.catalog.tableExists(options.target_table)
    assert not spark.catalog.tableExists(options.dead_letter_table)
    assert not list_files(options.claim_dir)


def test_rejections_are_logged_and_restart_is_idempotent(
    spark, workspace, sink, log, caplog
):
    log.upload(("a.csv", 1, b"first\nx\n"), ("b.csv", 1, b"fifth\ny\n"))
    with caplog.at_level(logging.WARNING):
        assert len(IngestJob(spark, workspace.options(log.path)).close()) == 1
    assert 'unknown_field:fifth {"fifth":"y","source":"b.csv"}' in caplog.text

    files_before = list_files(workspace.path("tables"))
    assert IngestJob(spark, workspace.options(log.path)).close() == []
    IngestJob(spark, workspace.options(log.path, job_name="fresh")).close()
    assert list_files(workspace.path("tables")) == files_before


def test_one_batch_per_poll_matches_model(spark, workspace, sink, log, awkward_dir):
    tables = load_tables(awkward_dir)
    for _, uploads in sorted(
        rules.group_by_key(tables.landing_files, rules.poll_of).items()
    ):
        log.add(uploads)
        IngestJob(spark, workspace.options(log.path), sink=sink).close()
    assert_same_rows(read_outcomes(sink), jobs.ingest_stream(tables))


def test_backlog_in_single_upload_batches_matches_model(spark, workspace, sink, log):
    for upload in awkward.SPLIT_POLL_TABLES.landing_files:
        log.add([upload])
    batches = IngestJob(spark, workspace.options(log.path, max_batch_bytes=1)).close()
    assert len(batches) == len(awkward.SPLIT_POLL_TABLES.landing_files) + 1
    assert_same_rows(read_outcomes(sink), jobs.ingest_stream(awkward.SPLIT_POLL_TABLES))


def test_out_of_order_part_files_match_model_after_crash(spark, workspace, sink, log):
    uploads = awkward.SPLIT_POLL_TABLES.landing_files[::-1]
    for upload in uploads[::2] + uploads[1::2]:
        log.add([upload])
    run_with_restarts(
        spark, workspace.options(log.path, max_batch_bytes=1), CrashPlan("dead letters")
    )
    assert_same_rows(read_outcomes(sink), jobs.ingest_stream(awkward.SPLIT_POLL_TABLES))


def test_streaming_query_processes_backlog_in_poll_order_and_bounded_batches(
    spark, workspace, sink, log
):
    log.upload(("a.csv", 50, b"first\nlater\n"), ("b.csv", 99, b"first\ny\n"))
    log.upload(("a.csv", 1, b"first\nx\n"))
    job = IngestJob(
        spark,
        workspace.options(log.path, poll_seconds=1, gap_seconds=1, max_batch_bytes=1),
    )
    query = job.start()
    deadline = time.monotonic() + 120
    try:
        while job.ledger.next_number() < 3 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_same_rows(loaded(sink), [("a.csv", "x"), ("b.csv", "y")])
    assert sink.target.read_with_batch().select("batch").distinct().count() == 2


def test_shuffled_lines_across_part_files_match_model(
    spark, workspace, sink, tmp_path, awkward_dir
):
    log = ParquetLog(tmp_path / "lines", "bulk_lines")
    tables = load_tables(awkward_dir)
    lines = random.Random(1).sample(tables.bulk_lines, len(tables.bulk_lines))
    for part in range(3):
        log.add(lines[part::3])
    IngestJob(
        spark,
        workspace.options(log.path, input_format=InputFormat.LINES, max_batch_bytes=1),
    ).close()
    assert_same_rows(read_outcomes(sink), jobs.ingest_large_files(tables))


def test_lines_are_written_once_regardless_of_header_arrival_order(
    spark, workspace, sink, tmp_path
):
    log = ParquetLog(tmp_path / "lines", "bulk_lines")
    options = workspace.options(
        log.path, input_format=InputFormat.LINES, max_batch_bytes=1
    )
    for block in [
        {2: "early", 3: None},
        {1: "first", 4: "beside"},
        {3: None, 5: "late", 6: "early", 7: None},
    ]:
        log.add(
            [
                (1, line_no, "a.csv", awkward.at(1), line)
                for line_no, line in block.items()
            ]
        )
        IngestJob(spark, options).close()
    assert_same_rows(
        loaded(sink), [("a.csv", "early"), ("a.csv", "beside"), ("a.csv", "late")]
    )
    assert sink.dead_letters.read().count() == 2
    assert workspace.ledger().claims().count() == 1


def test_buffered_poll_survives_restarts_and_failed_close(spark, workspace, sink, log):
    options = workspace.options(log.path)
    for name in "ba":
        log.upload((f"{name}.csv", 1, b"first\nx\n"))
        IngestJob(spark, options).catch_up()
        assert loaded(sink).isEmpty()
    failing_table = CrashingTable(
        spark, options.target_table, CrashPlan("target"), "target"
    )
    with pytest.raises(InjectedCrash):
        IngestJob(
            spark, options, sink=FailSafeSink(failing_table, sink.dead_letters)
        ).close()
    log.upload(("a.csv", 99, b"first\ny\n"), ("c.csv", 99, b"first\nx\n"))
    IngestJob(spark, options).close()
    assert_same_rows(loaded(sink), [("a.csv", "x"), ("c.csv", "x")])


def test_streaming_query_flushes_last_poll_when_log_is_idle(
    spark, workspace, sink, log
):
    log.upload(("a.csv", 1, b"first\nx\n"))
    job = IngestJob(spark, workspace.options(log.path, poll_seconds=1, gap_seconds=1))
    query = job.start()
    deadline = time.monotonic() + 120
    try:
        while job.ledger.next_number() == 1 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_same_rows(loaded(sink), [("a.csv", "x")])


def test_upload_content_is_not_shuffled(spark, workspace, sink, log):
    class PlanCapturingSink(FailSafeSink):
        def write(self, records, batch):
            plans.append(get_physical_plan(records))

    plans = []
    log.upload(("a.csv", 1, b"first\nx\n"))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        IngestJob(
            spark,
            workspace.options(log.path),
            sink=PlanCapturingSink(sink.target, sink.dead_letters),
        ).backfill()
    assert (
        "BroadcastHashJoin" in plans[0] and "hashpartitioning(upload_id" not in plans[0]
    )


@pytest.mark.parametrize("shared_claims", [False, True])
def test_tolerates_crashes_and_races_without_atomic_rename(
    spark, workspace, sink, log, shared_claims
):
    def run_job(job_name, crash_plan):
        options = workspace.options(
            log.path, job_name=job_name, shared_claims=shared_claims
        )
        ledger = ClaimLedger(
            spark, ObjectStorePath(spark, options.claim_dir, crash_plan)
        )
        for _ in range(len(crash_plan.pending)):
            with pytest.raises(StreamingQueryException, match="planned crash"):
                IngestJob(spark, options, ledger=ledger).close()
        IngestJob(spark, options, ledger=ledger).close()

    log.add(awkward.SPLIT_POLL_TABLES.landing_files)
    runs = [
        lambda: run_job("a", CrashPlan("draft", "entry")),
        lambda: run_job("b", CrashPlan()),
    ]
    run_concurrently(spark, runs if shared_claims else runs[:1])
    assert_same_rows(read_outcomes(sink), jobs.ingest_stream(awkward.SPLIT_POLL_TABLES))


def test_dropped_duplicates_extend_session_across_restarts(spark, workspace, sink, log):
    for second in (100, 108, 116, 126):
        # The synthetic invalid UTF-8 byte checks that malformed lines are never deduplicated.
        log.upload((f"{second}.csv", second, b"first\nx\n\xff"))
        IngestJob(spark, workspace.options(log.path, poll_seconds=2), sink=sink).close()
    assert_same_rows(loaded(sink), [("100.csv", "x"), ("126.csv", "x")])
    assert sink.dead_letters.read().count() == 4


@pytest.mark.parametrize(
    "settings", [{}, {"gap_seconds": 3600}, {"shared_claims": True}]
)
def test_batch_is_written_exactly_once_despite_crash_after_each_write(
    spark, workspace, sink, log, settings
):
    log.upload(("earlier.csv", 1, b"first\nx\n"))
    run_with_restarts(spark, workspace.options(log.path, **settings), CrashPlan())
    log.upload(("a.csv", 99, awkward.PEOPLE_CSV), ("earlier.csv", 99, b"first\ny\n"))
    crash_plan = CrashPlan("target", "dead letters", "claims")
    run_with_restarts(spark, workspace.options(log.path, **settings), crash_plan)
    assert not crash_plan.pending
    assert_same_rows(
        loaded(sink), [("earlier.csv", "x"), ("a.csv", "Ada"), ("a.csv", "Bo")]
    )
    assert sink.dead_letters.read().count() == 2
    assert workspace.ledger().claims().count() == 2


def test_batch_is_recomputed_after_executor_loss_between_writes(
    spark, workspace, sink, awkward_dir
):
    class ExecutorLossTable(ParquetTable):
        def append(self, df, batch):
            spark_env = spark.sparkContext._jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)
            return super().append(df, batch)

    executor_loss_sink = FailSafeSink(
        sink.target, ExecutorLossTable(spark, sink.dead_letters.name)
    )
    IngestJob(
        spark,
        workspace.options(f"{awkward_dir}/landing_files.parquet"),
        sink=executor_loss_sink,
    ).close()
    assert_same_rows(read_outcomes(sink), jobs.ingest_stream(load_tables(awkward_dir)))


def test_backfill_claims_only_after_writing_and_resumes_on_rerun(
    spark, workspace, sink, log
):
    options = workspace.options(log.path)
    log.upload(("a.csv", 1, b"first\nx\n"), ("b.csv", 9999, b"first\nx\n"))
    failing_table = CrashingTable(
        spark, options.dead_letter_table, CrashPlan("dead letters"), "dead letters"
    )
    with pytest.raises(InjectedCrash):
        IngestJob(
            spark, options, sink=FailSafeSink(sink.target, failing_table)
        ).backfill()
    assert workspace.ledger().claims().isEmpty()

    log.upload(("c.csv", 99999, b"first\ny\n"))
    IngestJob(spark, options).backfill()
    assert_same_rows(loaded(sink), [("a.csv", "x")])
    IngestJob(spark, options).backfill()
    IngestJob(spark, options).close()
    assert_same_rows(loaded(sink), [("a.csv", "x"), ("c.csv", "y")])


def test_released_file_is_reingested_and_reclaimed(spark, workspace, sink, log):
    options = workspace.options(log.path)
    log.upload(("a.csv", 1, b"first\nx\n"), ("b.csv", 1, b"first\ny\n"))
    IngestJob(spark, options).close()
    workspace.ledger().release(
        spark.createDataFrame([("a",), ("unknown",)], "file_key string")
    )
    log.upload(("new.csv", 99, b"first\nz\n"))
    IngestJob(
        spark, dataclasses.replace(options, job_name="replay", released_only=True)
    ).close()
    assert_same_rows(loaded(sink), [("a.csv", "x"), ("a.csv", "x"), ("b.csv", "y")])
    claims_df = workspace.ledger().claims().select("file_key", "job", "held")
    assert_same_rows(claims_df, [("a", "replay", True), ("b", "ingest", True)])


def test_path_identity_distinguishes_files_with_same_name(spark, workspace, sink, log):
    log.upload(
        ("x/a.csv", 1, b"first\n1\n"),
        ("y/a.csv", 1, b"first\n2\n"),
        ("x/a.csv", 99, b"first\n3\n"),
    )
    IngestJob(
        spark, workspace.options(log.path, file_identity=FileIdentity.PATH)
    ).close()
    assert_same_rows(loaded(sink), [("a.csv", "1"), ("a.csv", "2")])
