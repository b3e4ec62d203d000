"""Tests for scratch folders, caching and job state."""

from types import SimpleNamespace

import pytest

from quayside.storage.files import VersionedFolders, OwnedFolder, StorePath
from quayside.storage.progress import StateSnapshots, JobState, Journal
from quayside.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchSpace,
    caching,
    materialize,
    create_scratch_folder,
)
from tests.support import assert_same_rows


def mock_session_without_shared_dir(master):
    return SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert_same_rows(materialized_df, spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with pytest.raises(ConnectionError), ScratchSpace(spark) as scratch:
        dfs = [
            scratch.store(spark.range(3)),
            scratch.store(spark.range(3)),
            materialize(spark.range(3)),
        ]
        files = [StorePath(spark, df.inputFiles()[0]) for df in dfs]
        scratch.release(dfs[0])
        assert [file.exists() for file in files] == [False, True, True]
        raise ConnectionError
    assert [file.exists() for file in files] == [False, False, True]


def test_journal_tracks_length_and_does_not_overwrite_entries(spark, tmp_path):
    journal = Journal(StorePath(spark, str(tmp_path)))
    for index in range(10):
        assert len(journal) == index and journal.get(index) is None
        assert journal.put(index, [index]) == journal.put(index, "later") == [index]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert create_scratch_folder(
        mock_session_without_shared_dir("local[2]")
    ).name.startswith("quayside_")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(mock_session_without_shared_dir("yarn"))


def test_caching_unpersists_on_failure(spark):
    df = spark.range(17)
    with pytest.raises(ConnectionError), caching() as cache:
        assert cache(df).storageLevel.useMemory
        raise ConnectionError
    assert not df.storageLevel.useMemory


def test_batch_names_are_stable_on_restart_and_differ_for_new_job_state(
    spark, tmp_path
):
    first, restarted, fresh = (
        JobState(spark, str(tmp_path / name), "job").batch_name(0) for name in "aab"
    )
    assert first == restarted != fresh


def test_before_returns_latest_snapshot_from_strictly_earlier_step(spark, tmp_path):
    snapshots = StateSnapshots(StorePath(spark, str(tmp_path)))
    snapshots.save(2, spark.range(2, 3))
    snapshots.save(5, spark.range(5, 6))
    snapshots.save(5, spark.range(99, 100))
    assert snapshots.before(2) is None
    assert_same_rows(snapshots.before(5), [(2,)])
    assert_same_rows(snapshots.before(9), [(5,)])


def test_removes_only_superseded_owned_folders(spark, tmp_path):
    root = StorePath(spark, str(tmp_path))
    versions = VersionedFolders()
    (root / "foreign").make_folder()
    folders = [OwnedFolder.under(root) for _ in range(4)]
    for folder in folders:
        folder.make_folder()
        versions.add(folder)
    assert set(root.names()) == {"foreign", folders[2].name, folders[3].name}
