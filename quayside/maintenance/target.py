"""Target table maintenance: deduplicate replayed rows, reload files and merge new records."""

from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
)

from quayside.functions.paths import file_name
from quayside.operators.csv_records import key_by_content, scan_files
from quayside.operators.json_records import append_source_field
from quayside.operators.routing import (
    select_accepted_rows,
    rejected,
    route_records,
    route_envelopes,
)
from quayside.operators.skew import broadcast_if_small, join_lookup_by_size
from quayside.sinks.dead_letters import write_dead_letters
from quayside.sinks.tables import ParquetTable, Table
from quayside.storage.claims import ClaimLedger
from quayside.storage.scratch import caching, materialize


def deduplicate_table(target: ParquetTable) -> DataFrame:
    """Deduplicate the table and return its distinct rows, each with the number of duplicates ``removed``."""
    rewrite = target.rewrite()
    rows = rewrite.stored.selectExpr("struct(*) AS row")
    duplicate_counts = materialize(
        rows.groupBy("row").agg((count("*") - 1).alias("removed"))
    )
    rewrite.commit(
        duplicate_counts.select("row.*"),
        changed=duplicate_counts.filter("removed > 0").select("row.*"),
    )
    return duplicate_counts.select("row.*", "removed")


def merge_new_records(envelopes: DataFrame, target: Table) -> DataFrame:
    """Insert valid records that are not already in the table, comparing all columns except ``source``.

    Returns the inserted rows, each with the ``envelope_id`` of its first arrival. Existing and incoming
    records are compared in one null-safe aggregation, where partial aggregation reduces hot keys.
    """
    value_columns = [
        f"`{name}`" for name in target.schema.names if name.lower() != "source"
    ]
    routed_df = route_envelopes(envelopes, target.schema)
    incoming_df = select_accepted_rows(
        routed_df.withColumn("origin", struct("arrival_ts", "source", "envelope_id")),
        "origin",
    )
    new_records = materialize(
        incoming_df.unionByName(target.read(), allowMissingColumns=True)
        .groupBy(value_columns)
        .agg(
            F.min("origin").alias("origin"),
            bool_or(isnull("origin")).alias("is_stored"),
        )
        .filter("NOT is_stored")
        .select("origin.envelope_id", "origin.source", *value_columns)
    )
    if not new_records.isEmpty():
        target.append(new_records, f"merge-{uuid4().hex}")
    return new_records


@dataclass(frozen=True)
class ReloadResult:
    """The result of ``reload_sources``: the distinct sources whose rows were replaced."""

    sources: DataFrame

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``reloaded`` flag to target rows, indicating whether their source was reloaded."""
        reloaded_sources = self.sources.withColumn("reloaded", lit(True))
        flagged_df = join_lookup_by_size(
            df, reloaded_sources, ["source"], spread_by="*"
        )
        return flagged_df.withColumn("reloaded", col("reloaded").isNotNull())


def reload_sources(
    uploads: DataFrame, target: ParquetTable, dead_letters: Table
) -> ReloadResult:
    """Replace the rows of each existing source with the distinct records from its latest upload.

    A source is unchanged if it has no upload or its latest has no valid records. Reloaded uploads are
    tracked in a per-table ledger and skipped on later runs, so none is dead-lettered twice. Only
    partitions with deleted or inserted rows are rewritten. The next run resumes an interrupted reload.
    """
    ledger = ClaimLedger(target.spark, target.home / "_reloads")
    batch_id = f"reload-{uuid5(NAMESPACE_URL, str(target.home)).hex[:12]}-{ledger.next_number()}"
    is_resumed = ledger.is_drafted(batch_id)
    rewrite = target.rewrite()
    latest_uploads = (
        uploads.filter(octet_length("content") > 0)
        .groupBy(file_name("path").alias("source"))
        .agg(F.max(struct("uploaded_at", "upload_id")).alias("newest"))
        .join(rewrite.stored.select("source").distinct(), "source", "left_semi")
        .selectExpr(
            "source",
            "newest.upload_id",
            "newest.uploaded_at AS poll_ts",
            "true AS held",
        )
        .withColumn(
            "file_key", expr("concat_ws(':', upload_id, unix_micros(poll_ts), source)")
        )
    )
    with caching() as cache:
        pending_uploads = ledger.draft(
            ledger.unclaimed(cache(latest_uploads)), batch_id
        ).select("source", "upload_id", "poll_ts")
        files = uploads.select("upload_id", "content").join(
            broadcast_if_small(pending_uploads, pending_uploads.count()), "upload_id"
        )
        deduplicated_df = append_source_field(
            key_by_content(scan_files(files)).dropDuplicates(
                ["fingerprint", "upload_id"]
            )
        )
        routed_df = cache(
            route_records(deduplicated_df, target.schema).select(
                "row", "table_row", "failure_reason"
            )
        )
        write_dead_letters(rejected(routed_df), dead_letters, batch_id)
        result = ReloadResult(
            materialize(select_accepted_rows(routed_df).select("source").distinct())
        )
        flagged_df = result.mark(rewrite.stored)
        retained_df, deleted_df = (
            flagged_df.filter(condition).drop("reloaded")
            for condition in ("NOT reloaded", "reloaded")
        )
        rewrite.commit(
            retained_df.unionByName(select_accepted_rows(routed_df)),
            changed=deleted_df.unionByName(select_accepted_rows(routed_df)),
        )
    ledger.publish(batch_id)
    ledger.compact()
    if is_resumed:
        return ReloadResult(
            result.sources.union(
                reload_sources(uploads, target, dead_letters).sources
            ).distinct()
        )
    return result
