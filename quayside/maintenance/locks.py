"""Migrate per-file lock objects to the claim ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from quayside.storage.claims import ClaimLedger, claims_from_locks


def migrate_locks(locks: DataFrame, claim_dir: str, ledger: ClaimLedger) -> None:
    """Idempotently record one claim directory's locks in ``ledger``, preserving their held or released state."""
    ledger.record(
        claims_from_locks(locks.filter(col("claim_dir") == claim_dir)), "locks"
    )


def consolidate_locks(locks: DataFrame, ledger: ClaimLedger) -> DataFrame:
    """Record one claim per file, using its latest lock state across all directories, and return the stored rows.

    The locks are not modified, and the claims become visible in the ledger only once all are written.
    """
    latest_lock = expr(
        "min_by(struct(claim_dir, held), struct(-unix_micros(claimed_at), claim_dir))"
    )
    consolidated_df = (
        claims_from_locks(locks)
        .groupBy("file_key")
        .agg(
            count("*").alias("claims"),
            F.min("claimed_at").alias("first_claimed_at"),
            F.max("claimed_at").alias("claimed_at"),
            latest_lock.alias("latest"),
        )
    )
    return ledger.record(
        consolidated_df.select("*", "latest.*").drop("latest"), "folded-locks"
    )
