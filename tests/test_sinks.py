"""Tests for table writes, the fail-safe sink and retries."""

from datetime import date
from unittest.mock import Mock, patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from quayside.operators.routing import route_rows
from quayside.plans.drills import FlakyTable
from quayside.session import overriding
from quayside.sinks.dead_letters import dead_letter_table, write_dead_letters
from quayside.sinks.failsafe import write_formatted
from quayside.sinks.retry import RetryPolicy, is_transient
from quayside.sinks.tables import (
    MissingTable,
    RewriteCommitLog,
    ConcurrentAppendError,
    UnsafeTable,
    open_table,
    build_string_schema,
)
from quayside.storage.files import StorePath
from tests.awkward import START
from tests.support import assert_same_rows, collect_rows

NO_BACKOFF_POLICY = RetryPolicy(attempts=3, first_pause_seconds=0)


@pytest.fixture
def numbers(workspace):
    return workspace.create_table("numbers", "id bigint")


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('bad row'), id) AS id"
    )


def test_append_matches_columns_by_name_and_preserves_schema(spark, workspace):
    table = workspace.create_table(
        "wide", build_string_schema(["b", "A", "odd `name`.x"])
    )
    schema = table.read().schema
    table.append(
        spark.createDataFrame([("1", "2", "3")], ["a", "odd `name`.x", "other"]), "one"
    )
    assert_same_rows(spark.table(table.name), [(None, "1", "2")])
    assert table.read().schema == schema


def test_write_to_missing_table_raises_without_creating_tables(spark, workspace):
    table_names = workspace.table_name("absent"), workspace.table_name("dead")
    with pytest.raises(MissingTable):
        write_formatted(spark.range(1), lambda df: df, *table_names, batch="one")
    assert not any(map(spark.catalog.tableExists, table_names))


def test_append_is_idempotent_across_rewrites(spark, numbers):
    assert numbers.append(spark.range(2), "one")
    assert numbers.append(spark.range(2), "two")
    assert not numbers.append(spark.range(2), "one")
    assert_same_rows(
        numbers.read_with_batch(), [(0, "one"), (1, "one"), (0, "two"), (1, "two")]
    )
    for _ in range(2):
        rewrite = numbers.rewrite()
        rewrite.commit(rewrite.stored.distinct())
    numbers.append(spark.range(2), "two")
    numbers.append(spark.range(5, 6), "three")
    assert_same_rows(numbers.read(), [(0,), (1,), (5,)])


def test_retry_completes_partial_append(spark, numbers):
    flaky_table = FlakyTable(spark, numbers.name)
    df = spark.range(8, numPartitions=4)
    with pytest.raises(ConnectionError):
        flaky_table.append(df, "one")
    assert 0 < numbers.read().count() < 8
    flaky_table.append(df, "one")
    assert_same_rows(numbers.read(), df)


def test_append_commits_all_files_in_batch(spark, numbers):
    numbers.append(spark.range(70, numPartitions=70), "one")
    assert_same_rows(numbers.read(), spark.range(70))


@pytest.mark.parametrize("batch", ["", "_hidden", "../outside", "a~b"])
def test_batch_name_must_be_filename_safe(spark, numbers, batch):
    with pytest.raises(ValueError, match="batch name"):
        numbers.append(spark.range(1), batch)


def test_append_writes_no_rows_on_task_failure(spark, numbers):
    with pytest.raises(Exception, match="bad row"):
        numbers.append(make_failing_df(spark), "one")
    assert numbers.read().isEmpty()
    numbers.append(spark.range(8), "one")
    assert numbers.read().count() == 8


def test_rewrite_loses_no_rows_on_failure_or_concurrent_append(spark, numbers):
    numbers.append(spark.range(3), "one")
    with pytest.raises(Exception, match="bad row"):
        numbers.rewrite().commit(make_failing_df(spark))
    rewrite = numbers.rewrite()
    numbers.append(spark.range(3, 4), "two")
    with pytest.raises(ConcurrentAppendError):
        rewrite.commit(rewrite.stored)
    assert_same_rows(numbers.read(), spark.range(4))


@pytest.mark.parametrize("layout", ["orc", "parquet CLUSTERED BY (id) INTO 2 BUCKETS"])
def test_non_idempotent_tables_require_at_least_once_opt_in(spark, workspace, layout):
    spark.sql(
        f"CREATE TABLE {workspace.table_name('other')} (id bigint) USING {layout}"
    )
    with pytest.raises(UnsafeTable, match="at_least_once"):
        open_table(spark, workspace.table_name("other"))
    table = open_table(spark, workspace.table_name("other"), at_least_once=True)
    table.append(spark.range(3), "one")
    assert_same_rows(table.read(), spark.range(3))


def test_append_registers_only_written_partitions_before_and_after_rewrite(
    spark, workspace
):
    schema = "id bigint, part string, day date"
    table = workspace.create_table("parted", schema, partition_by=["part", "day"])
    partition_values = ["a/b c", None, "it's {x} ${y} \\ %41=é"]
    rows = [
        (row_id, part, date(2025, 3, 3) if row_id else None)
        for row_id, part in enumerate(partition_values)
    ]
    spark.range(1).write.parquet(f"{table.location()}/part=stray/day=2025-01-01")
    for _ in range(2):
        table.append(
            spark.createDataFrame(rows, schema).select("day", "part", "id"), "one"
        )
    assert_same_rows(table.read(), rows)
    rewrite = table.rewrite()
    rewrite.commit(rewrite.stored.filter("id > 0"))
    table.append(spark.createDataFrame(rows, schema), "two")
    assert_same_rows(table.read(), rows[1:] + rows)


def test_next_write_completes_rewrite_commit_interrupted_between_partitions(
    spark, workspace
):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    table = workspace.create_table("parted", df.schema, df, ["part"])
    original_move = RewriteCommitLog.move

    def move_and_fail(commit_log, *args):
        original_move(commit_log, *args)
        raise ConnectionError

    with patch.object(RewriteCommitLog, "move", move_and_fail), pytest.raises(
        ConnectionError
    ):
        table.rewrite().commit(df.filter("id > 1"))
    table.append(df.withColumn("id", df.id + 10), "later")
    assert_same_rows(
        table.read().select("id"), [(row_id,) for row_id in (2, 3, 10, 11, 12, 13)]
    )


def test_typed_values_round_trip_during_dst_overlap(spark, workspace):
    schema = (
        "at timestamp, tags array<string>, place struct<x: int, y: map<string, int>>"
    )
    table = workspace.create_table("typed", schema)
    df = spark.sql("""
        SELECT timestamp(at) AS at, array('a', NULL) AS tags, (1 AS x, map('k', 2) AS y) AS place
        FROM VALUES '2025-10-26T00:30:00Z', '2025-10-26T01:30:00Z' AS times(at)
    """)
    with overriding(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        write_formatted(
            df, lambda df: df, table.name, workspace.table_name("dead"), batch="one"
        )
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize(
    ("wanted", "value", "outcome"),
    [
        ("varchar(3)", "'äöü'", "äöü"),
        ("varchar(3)", "'abc '", "invalid_value:a"),
        ("int", "2.0", 2),
        ("int", "2.5D", "invalid_value:a"),
        ("tinyint", "300", "invalid_value:a"),
        ("float", "1e300D", "invalid_value:a"),
        (
            "string",
            "timestamp'2025-03-03 01:00:00+01:00'",
            "2025-03-03T00:00:00.000000Z",
        ),
        ("string", "array(1, NULL)", "[1,null]"),
        ("timestamp", "date'2025-03-03'", START),
        ("array<int>", "'[1]'", "invalid_value:a"),
        ("array<bigint>", "array(' 1', '', NULL)", [1, None, None]),
        ("struct<x: int NOT NULL>", "NULL", None),
        (
            "struct<x: int, y: int, z: int>",
            "(2 AS Y, 1 AS x)",
            {"x": 1, "y": 2, "z": None},
        ),
        ("struct<x: int>", "(1 AS x, 2 AS y)", "unknown_field:a.y"),
        ("struct<x: int>", "(1 AS x, 2 AS X)", "duplicate_field:a.x"),
        (
            "array<struct<x: int NOT NULL>>",
            "array(NULL, named_struct('x', int(NULL)))",
            "missing_required:a.x",
        ),
        (
            "map<string, array<varchar(1)>>",
            "map('k', array('a', 'bb'))",
            "invalid_value:a",
        ),
    ],
)
def test_values_are_cast_only_if_valid_for_target_type(spark, wanted, value, outcome):
    routed_df = route_rows(
        spark.sql(f"SELECT {value} AS a"), StructType.fromDDL(f"a {wanted}")
    )
    assert (
        routed_df.first().failure_reason
        or collect_rows(routed_df.select("row.a"))[0][0]
    ) == outcome


def test_rows_violating_table_schema_are_dead_lettered(spark, workspace):
    table = workspace.create_table("typed", "amount int NOT NULL, day date")
    df = spark.createDataFrame(
        [("1", "2025-03-03"), ("2", None), ("x", "y"), (None, "y")], ["Amount", "day"]
    )
    write_formatted(
        df, lambda df: df, table.name, workspace.table_name("dead"), batch="one"
    )
    assert_same_rows(table.read(), [(1, date(2025, 3, 3)), (2, None)])
    assert_same_rows(
        workspace.table("dead").read(),
        [
            ('{"Amount":"x","day":"y"}', "invalid_value:amount,day"),
            ('{"Amount":null,"day":"y"}', "missing_required:amount"),
        ],
    )


def test_dead_letter_table_has_two_required_columns(spark, workspace):
    table = dead_letter_table(spark, workspace.table_name("dead"))
    assert [(field.name, field.nullable) for field in table.schema] == [
        ("table_row", False),
        ("failure_reason", False),
    ]
    rejected_df = spark.sql(
        "SELECT 'é' AS table_row, 'short_row' AS failure_reason, 1 AS other"
    )
    metrics = write_dead_letters(rejected_df, table, "one")
    assert (metrics.rows, metrics.row_bytes, metrics.by_code["short_row"]) == (1, 2, 1)
    assert write_dead_letters(rejected_df, table, "one") is None
    write_dead_letters(rejected_df, dead_letter_table(spark, table.name), "two")
    with pytest.raises(Exception, match="requires a value for failure_reason"):
        write_dead_letters(
            rejected_df.selectExpr("table_row", "string(NULL) AS failure_reason"),
            table,
            "three",
        )
    assert_same_rows(table.read(), [("é", "short_row")] * 2)


@pytest.mark.parametrize(
    ("error", "calls"), [(TimeoutError, 3), (PermissionError, 1), (ValueError, 1)]
)
def test_retries_only_transient_errors_up_to_max_attempts(error, calls):
    action = Mock(side_effect=error)
    with pytest.raises(error):
        NO_BACKOFF_POLICY.run(action)
    assert action.call_count == calls


def test_retry_returns_first_successful_result():
    assert NO_BACKOFF_POLICY.run(Mock(side_effect=[ConnectionError, "done"])) == "done"


def test_is_transient_classifies_jvm_errors(spark, tmp_path):
    (tmp_path / "file").touch()
    root = StorePath(spark, str(tmp_path))
    with pytest.raises(Py4JJavaError) as write_error:
        (root / "file" / "child").touch()
    with pytest.raises(Py4JJavaError) as missing_file_error:
        (root / "absent").move_to(root / "elsewhere")
    assert is_transient(write_error.value)
    assert not is_transient(missing_file_error.value)
