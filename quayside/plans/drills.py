"""Recovery drills that inject write failures on real storage to verify that no rows are lost or duplicated."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date, lit

from quayside.audits.claims import count_keys_by_dataset
from quayside.concurrency import run_concurrently
from quayside.functions.clock import epoch_day
from quayside.maintenance.locks import migrate_locks
from quayside.operators.admission import first_upload_per_key, get_polled_uploads
from quayside.operators.json_records import parse_payloads, append_source_field
from quayside.options import IngestOptions
from quayside.plans.dataset import LIVE_CLAIM_DIR, read_live_claims, read
from quayside.plans.workspace import Workspace
from quayside.sinks.failsafe import FailSafeSink
from quayside.sinks.retry import RetryPolicy
from quayside.sinks.tables import ParquetTable, Partition
from quayside.sources.parquet import repartition_scan
from quayside.storage.claims import ClaimLedger, build_claims
from quayside.storage.files import StorePath
from quayside.storage.scratch import materialize
from quayside.streaming.ingest import IngestJob


class InjectedCrash(RuntimeError):
    """Simulates a node failure: the job terminates without handling the error or cleaning up."""


class CrashPlan:
    """Raises ``InjectedCrash`` once at each named crash point."""

    def __init__(self, *crash_points: str):
        self.pending = set(crash_points)

    def visit(self, crash_point: str) -> None:
        if crash_point in self.pending:
            self.pending.remove(crash_point)
            raise InjectedCrash(f"planned crash after writing the {crash_point}")


class CrashingTable(ParquetTable):
    """Table with a crash point after each append."""

    def __init__(
        self, spark: SparkSession, name: str, crash_plan: CrashPlan, crash_point: str
    ):
        super().__init__(spark, name)
        self._plan = crash_plan
        self._point = crash_point

    def append(self, df: DataFrame, batch: str) -> bool:
        computed = super().append(df, batch)
        self._plan.visit(self._point)
        return computed


class CrashingLedger(ClaimLedger):
    """Ledger with a "claims" crash point after claims are published but before the batch is marked complete."""

    def __init__(self, spark: SparkSession, claim_dir: str, crash_plan: CrashPlan):
        super().__init__(spark, claim_dir)
        self._plan = crash_plan

    def publish(self, batch: str) -> None:
        super().publish(batch)
        self._plan.visit("claims")


class FlakyTable(ParquetTable):
    """Table that raises ``ConnectionError`` once during an append, leaving a partial write."""

    has_failed = False

    def move_in(self, staging_dir: StorePath, partition: Partition) -> None:
        for name in [] if self.has_failed else staging_dir.data_names():
            (staging_dir / name).move_to(self.location(partition) / name)
            if not self.read().isEmpty():
                self.has_failed = True
                raise ConnectionError(f"planned loss of the connection to {self.name}")
        super().move_in(staging_dir, partition)


@dataclass(frozen=True)
class ObjectStorePath(StorePath):
    """Path with simulated object store semantics: put-if-absent is supported per object, but renames are not atomic.

    Object creation has two crash points: "draft" before the write and "entry" after it.
    """

    plan: CrashPlan

    def __truediv__(self, name: str) -> ObjectStorePath:
        return replace(self, location=str(StorePath(self.spark, self.location) / name))

    def move_to(self, destination: StorePath) -> None:
        destination.make_folder()
        for name in self.names()[:1]:
            StorePath.move_to(self / name, destination / name)
        raise ConnectionError(f"the rename of {self} broke off after its first object")

    def create_once(self, text: str) -> str:
        self.plan.visit("draft")
        stored_text = super().create_once(text)
        if stored_text == text:
            self.plan.visit("entry")
        return stored_text


def run_with_restarts(
    spark: SparkSession, options: IngestOptions, crash_plan: CrashPlan
) -> None:
    """Run the job to the end of whole polls, building it anew from stored state after each planned crash."""
    while True:
        sink = FailSafeSink(
            CrashingTable(spark, options.target_table, crash_plan, "target"),
            CrashingTable(spark, options.dead_letter_table, crash_plan, "dead letters"),
        )
        pending_before = set(crash_plan.pending)
        try:
            IngestJob(
                spark,
                options,
                sink=sink,
                ledger=CrashingLedger(spark, options.claim_dir, crash_plan),
            ).close()
            return
        except (InjectedCrash, StreamingQueryException):
            if crash_plan.pending == pending_before:
                raise


def retry_safe_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily batches to flaky tables, replay the first batch, and count the stored rows per day."""
    workspace = Workspace(spark)
    target = FlakyTable(spark, workspace.create_target().name)
    dead_letters = FlakyTable(spark, workspace.create_dead_letters().name)
    sink = FailSafeSink(target, dead_letters, RetryPolicy(first_pause_seconds=0.05))
    envelopes_df = read(spark, data_dir, "envelopes").select(
        "source", "payload", "delivered_at"
    )
    delivery_day = epoch_day("delivered_at")
    days = sorted(
        day for (day,) in envelopes_df.select(delivery_day).distinct().collect()
    )
    for day in days + days[:1]:
        batch_df = repartition_scan(envelopes_df.filter(delivery_day.eqNullSafe(day)))
        sink.write(append_source_field(parse_payloads(batch_df)), batch=f"day{day}")

    counts_df = count_keys_by_dataset(
        "batch",
        {"loaded": target.read_with_batch(), "dead": dead_letters.read_with_batch()},
    )
    batch_day = date_from_unix_date(F.replace("batch", lit("day")).cast("int")).alias(
        "batch_day"
    )
    return counts_df.select(batch_day, "loaded", "dead")


def object_store_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race two claimants for all file keys without atomic renames, crashing one, and report each key's winner."""
    workspace = Workspace(spark)
    migrate_locks(
        read(spark, data_dir, "file_claims"), LIVE_CLAIM_DIR, workspace.ledger()
    )
    candidates_df = materialize(
        first_upload_per_key(
            get_polled_uploads(read(spark, data_dir, "landing_files")), "size_bytes"
        )
    )

    def acquire_claims(claimant: str, crash_plan: CrashPlan) -> DataFrame:
        while True:
            ledger = ClaimLedger(
                spark, ObjectStorePath(spark, workspace.path("claims"), crash_plan)
            )
            try:
                granted_df = ledger.contend(
                    build_claims(candidates_df, claimant),
                    workspace.state(claimant).batch_name(0),
                )
                return granted_df.select("file_key", lit(claimant).alias("claimant"))
            except InjectedCrash:
                continue

    results = run_concurrently(
        spark,
        [
            partial(acquire_claims, "a", CrashPlan("draft", "entry")),
            partial(acquire_claims, "b", CrashPlan()),
        ],
    )
    agg_exprs = count("*").cast("int").alias("grants"), F.min("claimant").alias(
        "winner"
    )
    grant_summary_df = (
        reduce(DataFrame.union, results).groupBy("file_key").agg(*agg_exprs)
    )
    initial_state_df = read_live_claims(spark, data_dir).selectExpr(
        "file_key", "IF(held, 'held', 'released') AS state_before"
    )
    return (
        initial_state_df.join(candidates_df.select("file_key"), "file_key", "full")
        .join(
            workspace.ledger().claims().select("file_key", "held"), "file_key", "left"
        )
        .join(grant_summary_df, "file_key", "left")
        .fillna({"state_before": "absent", "held": False, "grants": 0})
    )
