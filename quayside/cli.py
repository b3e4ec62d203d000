"""The command line: ``python -m quayside <command>``."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence

from quayside.audits.landing import get_landing_status
from quayside.maintenance.retract import retract_files
from quayside.options import FileIdentity, IngestOptions, InputFormat, InvalidOptions
from quayside.plans.catalogue import discover_plans
from quayside.session import build_session
from quayside.sinks.dead_letters import DEAD_LETTER_SCHEMA
from quayside.sinks.quarantine import QUARANTINE_SCHEMA
from quayside.sinks.tables import MissingTable, UnsafeTable
from quayside.sources.folder import LandingFolder
from quayside.storage.claims import ClaimLedger
from quayside.storage.files import StorePath
from quayside.streaming.ingest import IngestJob

EXIT_REFUSED = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (InvalidOptions, MissingTable, UnsafeTable) as refusal:
        print(f"quayside: {refusal}", file=sys.stderr)
        return EXIT_REFUSED
    return 0


def _watch(arguments: argparse.Namespace) -> None:
    """Ingest arriving files until stopped."""
    _build_job(arguments).start().awaitTermination()


def _catch_up(arguments: argparse.Namespace) -> None:
    """Ingest the files that arrived since the last run, and stop."""
    _build_job(arguments).catch_up()


def _close(arguments: argparse.Namespace) -> None:
    """Like catch-up, for a log whose newest poll is known to be whole and need not wait for a later run."""
    _build_job(arguments).close()


def _status(arguments: argparse.Namespace) -> None:
    """Count the files of a landing folder that are admitted, claimed, pending, empty, damaged or unmatched."""
    job = _build_job(arguments)
    if not isinstance(job.source, LandingFolder):
        raise InvalidOptions("status needs the input_format 'folder'")
    get_landing_status(job.source, job.ledger).groupBy("status").count().orderBy(
        "status"
    ).show()


def _retract(arguments: argparse.Namespace) -> None:
    """Take the rows of all released files out of both tables, so that reading them again doubles nothing."""
    if (
        arguments.file_identity == FileIdentity.PATH
        or arguments.at_least_once
        or arguments.tables_dir
    ):
        raise InvalidOptions(
            "retract needs plain Parquet tables in a metastore, and the file_identity 'stem'"
        )
    job = _build_job(arguments)
    retract_files(job.ledger.released(), job.sink.target, job.sink.dead_letters)


def _backfill(arguments: argparse.Namespace) -> None:
    """Ingest all unclaimed files in one batch, removing duplicates across all of them."""
    _build_job(arguments).backfill()


def _release(arguments: argparse.Namespace) -> None:
    """Release claims, so that a folder's next poll, or a fresh launch on a log, reads those files again."""
    spark = build_session()
    files = spark.createDataFrame(
        [(key,) for key in arguments.file_keys], "file_key string"
    )
    ClaimLedger(spark, arguments.claim_dir).release(files)


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a ready-made job or report on a dataset folder."""
    result = discover_plans()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _list_plans(_: argparse.Namespace) -> None:
    """List the ready-made jobs and reports."""
    for name, plan in sorted(discover_plans().items()):
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _build_job(arguments: argparse.Namespace) -> IngestJob:
    given = {
        field.name: getattr(arguments, field.name)
        for field in dataclasses.fields(IngestOptions)
    }
    options = IngestOptions(
        **{name: value for name, value in given.items() if value is not None}
    )
    spark = build_session(f"quayside-{options.job_name}")
    if arguments.tables_dir:
        _register_tables(StorePath(spark, arguments.tables_dir), options)
    return IngestJob(spark, options)


def _register_tables(tables_dir: StorePath, options: IngestOptions) -> None:
    """Make the job's tables known to a catalog that forgets them between sessions."""
    spark = tables_dir.spark
    target = tables_dir / options.target_table
    if not target.data_names():
        raise MissingTable(
            f"{target} holds no Parquet file to take the target's columns from"
        )
    spark.catalog.createTable(options.target_table, target.qualified(), "parquet")
    for name, schema in (options.dead_letter_table, DEAD_LETTER_SCHEMA), (
        options.quarantine_name,
        QUARANTINE_SCHEMA,
    ):
        (tables_dir / name).make_folder()
        spark.catalog.createTable(
            name, (tables_dir / name).qualified(), "parquet", schema
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Incremental CSV ingestion on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, run) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        return command

    for run in (_watch, _catch_up, _close, _backfill, _status, _retract):
        _add_job_options(add(run.__name__.lstrip("_").replace("_", "-"), run))

    release = add("release", _release)
    release.add_argument("--claim-dir", required=True)
    release.add_argument(
        "file_keys",
        nargs="+",
        metavar="FILE_KEY",
        help="a file name without its last extension",
    )

    plan = add("plan", _run_plan)
    plan.add_argument(
        "name",
        choices=sorted(discover_plans()),
        metavar="NAME",
        help="see the command 'plans'",
    )
    plan.add_argument("data_dir", metavar="DATA_DIR")
    plan.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )

    add("plans", _list_plans)
    return parser


def _add_job_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--input-path",
        required=True,
        help="the landing folder, a glob over it, or a Parquet log of uploads or lines",
    )
    add(
        "--claim-dir",
        required=True,
        help="the ledger of processed files; a new one replays everything",
    )
    add("--target-table", required=True, help="the existing table for accepted rows")
    add(
        "--dead-letter-table",
        required=True,
        help="the table for rejected rows, created if needed",
    )
    add(
        "--tables-dir",
        help="without a metastore: where the tables lie, as Parquet folders of their names",
    )
    add(
        "--input-format",
        type=InputFormat,
        choices=list(InputFormat),
        help="default: folder",
    )
    add("--path-glob", help="a pattern for the whole relative path; default: **")
    add("--poll-seconds", type=int, help=f"default: {IngestOptions.poll_seconds}")
    add(
        "--gap-seconds",
        type=int,
        help=f"the session gap of duplicate removal; default: {IngestOptions.gap_seconds}",
    )
    add("--delimiter", help="default: a comma")
    add(
        "--file-identity",
        type=FileIdentity,
        choices=list(FileIdentity),
        help="what is claimed; default: stem",
    )
    add("--job-name", help="a new name starts afresh on the same claims")
    add(
        "--state-dir",
        help="where progress is kept; default: inside the claim directory",
    )
    add(
        "--quarantine-table",
        help="the table that lists damaged files, created if needed",
    )
    add(
        "--shared-claims",
        action="store_true",
        help="other jobs use the claim directory at the same time",
    )
    add(
        "--released-only",
        action="store_true",
        help="read only files whose claims were released",
    )
    add(
        "--skip-hidden",
        action="store_true",
        help="leave out files and folders whose names begin with _ or .",
    )
    add(
        "--max-batch-bytes",
        type=int,
        help="how much of a Parquet log one batch takes; default: 16 GB",
    )
    add(
        "--at-least-once",
        action="store_true",
        help="accept tables in which a retry may repeat rows",
    )
