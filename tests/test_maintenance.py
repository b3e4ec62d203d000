"""Idempotency and failure recovery tests for the maintenance jobs."""

from unittest.mock import patch

import pytest

from quayside.maintenance.redrive import ColumnRepair, redrive
from quayside.maintenance.retract import retract_files
from quayside.maintenance.target import (
    merge_new_records,
    reload_sources,
    deduplicate_table,
)
from quayside.plans.dataset import TARGET_SCHEMA
from quayside.sinks.dead_letters import DEAD_LETTER_SCHEMA
from quayside.sinks.tables import TableRewrite
from tests.awkward import build_upload_rows
from tests.support import (
    assert_same_rows,
    make_envelope_rows,
    list_files,
    create_dataframe,
)

EXISTING_ROWS = [
    ("a.csv", "old", None, None),
    ("a.csv", "old", None, None),
    ("b.csv", "old", "", None),
]


@pytest.fixture(params=[[], ["source"]], ids=["whole", "partitioned"])
def target(request, spark, workspace):
    return workspace.create_table(
        "target",
        TARGET_SCHEMA,
        create_dataframe(spark, "target_rows", EXISTING_ROWS),
        request.param,
    )


def stored(target):
    return target.read().select(TARGET_SCHEMA.names)


def get_data_files(table, condition):
    return set(table.read().filter(condition).select("_metadata.file_path").collect())


def patch_commit_failure():
    return patch.object(TableRewrite, "commit", side_effect=ConnectionError)


def test_deduplicate_table_is_idempotent(target):
    assert_same_rows(deduplicate_table(target).select("removed"), [(1,), (0,)])
    assert_same_rows(deduplicate_table(target).select("removed"), [(0,), (0,)])
    assert_same_rows(stored(target), set(EXISTING_ROWS))


def test_merge_new_records_is_idempotent(spark, target):
    arrivals = [
        ('{"first":"old"}', "c", 0),
        ('{"first":"new"}', "d", 5),
        ('{"FIRST":"new","third":null}', "e", 1),
    ]
    envelopes_df = create_dataframe(spark, "envelopes", make_envelope_rows(arrivals))
    assert_same_rows(
        merge_new_records(envelopes_df, target), [(3, "e", "new", None, None)]
    )
    files_before = list_files(target.location())
    assert merge_new_records(envelopes_df, target).isEmpty()
    assert list_files(target.location()) == files_before
    assert_same_rows(stored(target), [*EXISTING_ROWS, ("e", "new", None, None)])


def test_reload_preserves_data_on_failure_and_is_idempotent(spark, workspace, target):
    dead_letters = workspace.create_dead_letters()
    rejected_csv = b"fifth\nx\n"
    files = [
        ("x/a.csv", 1, b"first,second\nnew,row\nshort\n"),
        ("b.csv", 1, rejected_csv),
        ("c.csv", 1, rejected_csv),
    ]
    uploads_df = create_dataframe(spark, "landing_files", build_upload_rows(files))
    with patch_commit_failure(), pytest.raises(ConnectionError):
        reload_sources(uploads_df, target, dead_letters)
    assert_same_rows(stored(target), EXISTING_ROWS)
    for _ in range(2):
        reload_sources(uploads_df, target, dead_letters)
        assert_same_rows(
            stored(target), [("a.csv", "new", "row", None), EXISTING_ROWS[-1]]
        )
        assert_same_rows(
            dead_letters.read().select("failure_reason"),
            [("short_row",), ("unknown_field:fifth",)],
        )


def test_reload_skips_unchanged_files_without_rewriting_their_partitions(
    spark, workspace, target
):
    dead_letters = workspace.create_dead_letters()
    files = [
        ("a.csv", 1, b"first,second\nnew,row\nshort\n"),
        ("b.csv", 2, b"first\nnewer\n"),
    ]
    reload_sources(
        create_dataframe(spark, "landing_files", build_upload_rows(files[:1])),
        target,
        dead_letters,
    )
    data_files_before = get_data_files(target, "source = 'a.csv'")
    result = reload_sources(
        create_dataframe(spark, "landing_files", build_upload_rows(files)),
        target,
        dead_letters,
    )
    assert_same_rows(result.sources, [("b.csv",)])
    assert_same_rows(
        stored(target), [("a.csv", "new", "row", None), ("b.csv", "newer", None, None)]
    )
    assert dead_letters.read().count() == 1
    assert (
        not target.partition_columns
        or get_data_files(target, "source = 'a.csv'") == data_files_before
    )


def test_retraction_completes_on_retry_and_is_idempotent(spark, workspace, target):
    dead_letter_rows = [
        ('{"source":"a.txt"}', "short_row"),
        ('{"source":"A.csv"}', "short_row"),
        ("a.csv", "free text"),
    ]
    dead_letters = workspace.create_dead_letters(
        create_dataframe(spark, "dead_letters", dead_letter_rows)
    )
    snapshots = []
    released_df = spark.sql("SELECT 'a' AS file_key")
    with patch_commit_failure(), pytest.raises(ConnectionError):
        retract_files(released_df, target, dead_letters)
    assert_same_rows(stored(target), EXISTING_ROWS)
    unaffected_files = get_data_files(target, "source = 'b.csv'")
    for _ in range(2):
        retract_files(released_df, target, dead_letters)
        assert_same_rows(stored(target), EXISTING_ROWS[2:])
        assert_same_rows(dead_letters.read(), dead_letter_rows[1:])
        snapshots.append(get_data_files(target, "true"))
    assert snapshots[0] == snapshots[1] and (
        not target.partition_columns or snapshots[0] == unaffected_files
    )


@pytest.mark.parametrize("partition_by", [[], ["failure_reason"]])
def test_interrupted_redrive_loads_exactly_once_and_preserves_newer_dead_letters(
    spark, workspace, partition_by
):
    def make_dead_letters(*payloads):
        return create_dataframe(
            spark, "dead_letters", [(payload, "reason") for payload in payloads]
        )

    target = workspace.create_target()
    repair = ColumnRepair(rename={"Name": "first"})
    pending_df = make_dead_letters('{"name":"a"}', '{"name":"a"}', '{"other":"b"}')
    dead_letters = workspace.create_table(
        "dead", DEAD_LETTER_SCHEMA, pending_df, partition_by
    )
    with patch_commit_failure(), pytest.raises(ConnectionError):
        redrive(dead_letters, target, repair)
    dead_letters.append(make_dead_letters('{"NAME":"c"}'), "meanwhile")

    redrive(dead_letters, target, repair)
    assert_same_rows(target.read().select("first"), [("a",), ("a",)])
    assert_same_rows(
        dead_letters.read(), make_dead_letters('{"other":"b"}', '{"NAME":"c"}')
    )
    for _ in range(2):
        redrive(dead_letters, target, repair)
        assert_same_rows(target.read().select("first"), [("a",), ("a",), ("c",)])
        assert_same_rows(dead_letters.read(), make_dead_letters('{"other":"b"}'))
