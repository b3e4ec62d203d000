"""Tests for the claim ledger."""

from functools import partial

import pytest
from pyspark.sql.functions import explode, lit

from quayside.concurrency import run_concurrently
from quayside.maintenance.locks import consolidate_locks, migrate_locks
from quayside.plans.drills import CrashPlan, ObjectStorePath, InjectedCrash
from quayside.storage.claims import ClaimLedger
from quayside.storage.files import StorePath
from tests import awkward
from tests.support import assert_same_rows, list_files, create_dataframe


@pytest.fixture
def ledger(spark, tmp_path):
    return ClaimLedger(spark, str(tmp_path))


@pytest.fixture
def claims(spark):
    return lambda keys: spark.range(1).select(
        explode(lit(list(keys))).alias("file_key"), lit(True).alias("held")
    )


def collect_file_keys(df):
    return sorted(row.file_key for row in df.collect())


def test_draft_is_idempotent_and_takes_effect_only_after_publish(ledger, claims):
    ledger.draft(claims("ab"), "one")
    assert collect_file_keys(ledger.unclaimed(claims("abc"))) == ["a", "b", "c"]
    assert collect_file_keys(ledger.draft(claims("xyz"), "one")) == ["a", "b"]
    ledger.publish("one")
    ledger.publish("one")
    assert collect_file_keys(ledger.unclaimed(claims("abc"))) == ["c"]
    assert collect_file_keys(ledger.draft(claims("xyz"), "one")) == ["a", "b"]


def test_concurrent_jobs_claim_each_file_exactly_once(spark, ledger, claims):
    requested_keys = ["abcd", "cdef", "efgh", "ghab", "aceg"]
    acquired_dfs = run_concurrently(
        spark, [partial(ledger.contend, claims(keys), keys) for keys in requested_keys]
    )
    assert sorted(key for df in acquired_dfs for key in collect_file_keys(df)) == list(
        "abcdefgh"
    )
    assert [
        collect_file_keys(ledger.contend(claims(keys), keys)) for keys in requested_keys
    ] == [collect_file_keys(df) for df in acquired_dfs]


def test_create_once_is_atomic_with_concurrent_writers(spark, tmp_path):
    marker = StorePath(spark, str(tmp_path)) / "marker"
    stored_contents = run_concurrently(
        spark, [partial(marker.create_once, name) for name in "abcdefgh"]
    )
    assert set(stored_contents) == {marker.read_text()} == {marker.create_once("late")}
    assert [file.name for file in tmp_path.iterdir()] == ["marker"]


@pytest.mark.parametrize(
    ("point", "rival_wins", "restart_wins"),
    [("draft", "bc", "a"), ("entry", "c", "ab")],
)
def test_claim_is_atomic_across_crashes(
    spark, claims, tmp_path, point, rival_wins, restart_wins
):
    def open_ledger(*crash_points):
        return ClaimLedger(
            spark, ObjectStorePath(spark, str(tmp_path), CrashPlan(*crash_points))
        )

    with pytest.raises(InjectedCrash):
        open_ledger(point).contend(claims("ab"), "mine")
    assert collect_file_keys(open_ledger().contend(claims("bc"), "rival")) == list(
        rival_wins
    )
    open_ledger().compact(after_entries=1)
    assert collect_file_keys(open_ledger().contend(claims("ab"), "mine")) == list(
        restart_wins
    )
    assert collect_file_keys(open_ledger().claims()) == list("abc")


def test_compaction_preserves_claim_states_and_old_entries(ledger, claims, tmp_path):
    ledger.record(claims("ab"), "one")
    ledger.record(claims("cd"), "two")
    ledger.release(claims("ac"))
    ledger.record(claims("a"), "three")
    files_before = list_files(tmp_path)
    ledger.compact(after_entries=3)
    ledger.release(claims("d"))
    assert_same_rows(
        ledger.claims().select("file_key", "held"),
        [("a", True), ("b", True), ("c", False), ("d", False)],
    )
    assert len({file.rpartition("/")[0] for file in ledger.claims().inputFiles()}) == 2
    assert files_before <= list_files(tmp_path)


def test_migrates_locks_from_one_or_all_directories_to_ledger(spark, claims, tmp_path):
    locks_df = create_dataframe(
        spark,
        "file_claims",
        [*awkward.TABLES["file_claims"], ("gone.lock", "trial", awkward.at(0), True)],
    )
    files_df = claims(["people-copy", "people", "gone", "latin"])
    migrated_ledger, consolidated_ledger = (
        ClaimLedger(spark, str(tmp_path / name)) for name in ("live", "folded")
    )
    migrate_locks(locks_df, "main", migrated_ledger)
    consolidate_locks(locks_df, consolidated_ledger)
    assert collect_file_keys(migrated_ledger.unclaimed(files_df)) == [
        "gone",
        "latin",
        "people",
    ]
    assert collect_file_keys(consolidated_ledger.unclaimed(files_df)) == [
        "latin",
        "people",
    ]
