"""Plans that run each maintenance job on a copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.clock import utc_day
from quayside.functions.paths import stem
from quayside.maintenance.locks import consolidate_locks
from quayside.maintenance.redrive import ColumnRepair, redrive
from quayside.maintenance.retract import retract_files
from quayside.maintenance.target import (
    merge_new_records,
    reload_sources,
    deduplicate_table,
)
from quayside.operators.skew import join_lookup_by_size
from quayside.plans.dataset import read_live_claims, read, read_repartitioned
from quayside.plans.workspace import Workspace, union_outcomes

KNOWN_REPAIR = ColumnRepair(drop=["sent_at"], rename={"fifth": "second"})


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead letters that are valid after ``KNOWN_REPAIR``; return loaded rows and remaining dead letters."""
    workspace = Workspace(spark)
    target = workspace.create_target()
    dead_letters = workspace.create_dead_letters(
        read_repartitioned(spark, data_dir, "dead_letters")
    )
    redrive(dead_letters, target, KNOWN_REPAIR)
    return union_outcomes(target.read(), dead_letters.read())


def target_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates appended by replays; return each remaining row with its count of removed duplicates."""
    return deduplicate_table(
        Workspace(spark).create_target(read(spark, data_dir, "target_rows"))
    )


def reload_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each loaded file's rows with those from its latest upload; return the updated target."""
    workspace = Workspace(spark)
    target = workspace.create_target(read(spark, data_dir, "target_rows"))
    reload_result = reload_sources(
        read_repartitioned(spark, data_dir, "landing_files"),
        target,
        workspace.create_dead_letters(),
    )
    return reload_result.mark(target.read())


def retract_released_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete released files' rows from a target partitioned by load date and from the dead-letter table."""
    workspace = Workspace(spark)
    claims_df = read_live_claims(spark, data_dir)
    target_df = read(spark, data_dir, "target_rows").withColumn(
        "file_key", stem("source")
    )
    load_days_df = claims_df.select("file_key", utc_day("claimed_at").alias("load_day"))
    target_df = (
        join_lookup_by_size(target_df, load_days_df, ["file_key"], spread_by="*")
        .drop("file_key")
        .hint("rebalance", "load_day")
    )
    target = workspace.create_table(
        "by_day", target_df.schema, target_df, partition_by=["load_day"]
    )
    dead_letters = workspace.create_dead_letters(
        read_repartitioned(spark, data_dir, "dead_letters")
    )
    retract_files(claims_df.filter("NOT held"), target, dead_letters)
    return union_outcomes(
        target.read().select("load_day", "source", "first", "second", "third"),
        dead_letters.read(),
    )


def append_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of new records into the target; return the inserted rows."""
    target = Workspace(spark).create_target(read(spark, data_dir, "target_rows"))
    return merge_new_records(read_repartitioned(spark, data_dir, "envelopes"), target)


def claim_ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate locks from all claim directories into a ledger that a job can start from; return its rows."""
    consolidated_df = consolidate_locks(
        read(spark, data_dir, "file_claims"), Workspace(spark).ledger()
    )
    return consolidated_df.withColumnRenamed("claimed_at", "last_claimed_at")
