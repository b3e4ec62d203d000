"""Tests for the command-line interface."""

from quayside.cli import EXIT_REFUSED, main
from tests.support import assert_same_rows


def build_job_arguments(workspace, input_path):
    return [
        *(
            "--input-path",
            str(input_path),
            "--claim-dir",
            workspace.path("claims"),
            "--delimiter",
            ";",
        ),
        *(
            "--target-table",
            workspace.table_name("target"),
            "--dead-letter-table",
            workspace.table_name("dead"),
        ),
    ]


def test_backfill_release_and_catch_up(workspace, tmp_path):
    target = workspace.create_target()
    (tmp_path / "a.csv").write_text("first;second\n1;2\n")
    (tmp_path / "b.csv").write_text("first\n3\n")
    assert main(["backfill", *build_job_arguments(workspace, tmp_path)]) == 0
    assert main(["release", "--claim-dir", workspace.path("claims"), "a"]) == 0
    assert main(["catch-up", *build_job_arguments(workspace, tmp_path)]) == 0
    assert_same_rows(
        target.read(), [("a.csv", "1", "2", None)] * 2 + [("b.csv", "3", None, None)]
    )


def test_retracted_file_is_pending_then_reloaded_once(workspace, tmp_path, capsys):
    target = workspace.create_target()
    arguments = build_job_arguments(workspace, tmp_path / "*.csv")
    (tmp_path / "a.csv").write_text("first\n1\n")
    assert (
        main(["catch-up", *arguments])
        == main(["release", "--claim-dir", workspace.path("claims"), "a"])
        == 0
    )
    assert main(["retract", *arguments]) == main(["status", *arguments]) == 0
    assert target.read().isEmpty() and "pending" in capsys.readouterr().out
    assert main(["close", *arguments]) == 0
    assert_same_rows(target.read(), [("a.csv", "1", None, None)])


def test_supports_parquet_directories_instead_of_catalog_tables(
    spark, workspace, tmp_path
):
    (tmp_path / "a.csv").write_text("first;second\n1;2\n3\n")
    tables_dir = workspace.path("folders")
    command = [
        "backfill",
        *build_job_arguments(workspace, tmp_path),
        "--tables-dir",
        tables_dir,
    ]
    target_path, dead_letter_path = (
        f"{tables_dir}/{workspace.table_name(name)}" for name in ("target", "dead")
    )
    assert main(command) == EXIT_REFUSED
    spark.createDataFrame(
        [], "source string, first string, second string"
    ).write.parquet(target_path)
    assert main(command) == 0
    assert_same_rows(spark.read.parquet(target_path), [("a.csv", "1", "2")])
    assert_same_rows(
        spark.read.parquet(dead_letter_path),
        [('{"raw_line":"3","source":"a.csv"}', "short_row")],
    )


def test_validation_errors_are_reported_on_stderr(workspace, tmp_path, capsys):
    assert main(["watch", *build_job_arguments(workspace, tmp_path)]) == EXIT_REFUSED
    assert "does not exist" in capsys.readouterr().err
    assert (
        main(
            ["watch", *build_job_arguments(workspace, tmp_path), "--poll-seconds", "0"]
        )
        == EXIT_REFUSED
    )
    assert "poll_seconds must be at least 1" in capsys.readouterr().err


def test_lists_and_runs_plans(spark, awkward_dir, tmp_path, capsys):
    assert main(["plans"]) == 0
    assert "dedup_gap_sweep" in capsys.readouterr().out
    assert (
        main(
            [
                "plan",
                "dedup_gap_sweep",
                awkward_dir,
                "--output",
                str(tmp_path / "sweep"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 8
