"""Audit reports on uploads, claims, and the target and dead-letter tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.audits import claims, columns, dead_letters, schemas, uploads
from quayside.plans.dataset import (
    TARGET_SCHEMA,
    VALUE_COLUMNS,
    read_live_claims,
    read,
    read_repartitioned,
)


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload was admitted or skipped, with its loaded, dead-lettered and duplicate line counts."""
    return uploads.build_load_report(
        read_repartitioned(spark, data_dir, "landing_files"), TARGET_SCHEMA
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads where a feed's header changed and report the differences."""
    return uploads.detect_header_changes(read(spark, data_dir, "landing_files"))


def split_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with dropped extra values, quoted commas or an unexpected delimiter."""
    return uploads.detect_split_corruption(
        read_repartitioned(spark, data_dir, "landing_files")
    )


def skipped_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skipped upload, the file that claimed its name, and the records that were not ingested."""
    return uploads.find_skipped_uploads(
        read_repartitioned(spark, data_dir, "landing_files")
    )


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical files admitted under different names and report whether their rows were written twice."""
    return uploads.find_duplicate_uploads(read(spark, data_dir, "landing_files"))


def claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live job's locks with the target, dead-letter table and landing area, per file."""
    return claims.reconcile_claims(
        read_live_claims(spark, data_dir),
        read(spark, data_dir, "target_rows"),
        read_repartitioned(spark, data_dir, "dead_letters"),
        read(spark, data_dir, "landing_files"),
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by failure code and offending column, with the affected files."""
    return dead_letters.summarize_failures(
        read_repartitioned(spark, data_dir, "dead_letters")
    )


def schema_widening_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns to add to the target schema, ordered to resolve the most dead letters first."""
    return dead_letters.plan_schema_widening(read(spark, data_dir, "dead_letters"))


def target_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, empty, padded and most frequent values of each target column."""
    return schemas.profile_columns(
        read(spark, data_dir, "target_rows").select(TARGET_SCHEMA.names)
    )


def unknown_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar target column for each unknown column in the dead letters."""
    target_df = read(spark, data_dir, "target_rows")
    dead_letters_df = read_repartitioned(spark, data_dir, "dead_letters")
    return columns.suggest_column_mapping(target_df, dead_letters_df, VALUE_COLUMNS)


def misplaced_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per loaded file and column, whether the values resemble those of another column."""
    return columns.find_misplaced_columns(
        read_repartitioned(spark, data_dir, "target_rows"), VALUE_COLUMNS
    )
