"""Compare deduplication results across candidate session gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from quayside.functions.clock import HOUR, MICROS, floor_time, micros_between
from quayside.operators.hot_keys import HotKeys
from quayside.operators.json_records import with_fingerprint
from quayside.operators.sessions import Sessionizer

CANDIDATE_GAPS = (1, 5, 10, 30, 60, 300, 3_600, 86_400)

_SESSION_COLUMNS = ("gap_seconds", "members", "is_mixed")


def sweep_gaps(envelopes: DataFrame, gaps: Sequence[int] = CANDIDATE_GAPS) -> DataFrame:
    """Return kept and removed record counts, the cross-file session count and the largest session size per gap.

    All gaps share one sort. A hot payload may occur every second, so it is sessionized in hourly
    blocks, and its sessions are then merged across block boundaries.
    """

    def sessionize_by_key(df: DataFrame) -> DataFrame:
        return _sessionize_within_blocks(
            df.repartition("fingerprint"), gaps, block=lit(0)
        ).select(*_SESSION_COLUMNS)

    def sessionize_by_hour(df: DataFrame) -> DataFrame:
        return _merge_boundary_sessions(
            _sessionize_within_blocks(df, gaps, block=floor_time("cell", HOUR))
        ).select(*_SESSION_COLUMNS)

    sessions = HotKeys(with_fingerprint(envelopes), "fingerprint").apply(
        ordinary=sessionize_by_key, hot=sessionize_by_hour
    )
    # Add a placeholder row per gap so that every gap appears in the result even for empty input.
    all_gaps = envelopes.sparkSession.tvf.explode(lit(list(gaps))).toDF("gap_seconds")
    return (
        sessions.unionByName(all_gaps, allowMissingColumns=True)
        .groupBy("gap_seconds")
        .agg(
            count("members").alias("kept"),
            F.sum(col("members") - 1).alias("removed"),
            count_if("is_mixed").alias("cross_file_sessions"),
            F.max("members").alias("largest_session"),
        )
        .fillna(0)
    )


def _sessionize_within_blocks(
    df: DataFrame, gaps: Sequence[int], block: Column
) -> DataFrame:
    """Compute sessions for every gap within each time block. ``is_mixed`` flags sessions with multiple sources.

    Spans built with the smallest gap never cross a session boundary of a larger gap. Running totals of
    records and source changes are computed over the spans, and each session's metrics are the change
    in those totals from its first span to its last.
    """
    source_aggs = [
        F.min("source").alias("source"),
        (F.min("source") != F.max("source")).alias("is_mixed"),
    ]
    block_window = Window.partitionBy("fingerprint", "block").orderBy("cell")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = (
        Sessionizer(min(gaps))
        .spans(df, *source_aggs)
        .withColumn("block", block)
        .withColumn(
            "quiet_before",
            micros_between(lag("last_ts").over(block_window), "first_ts"),
        )
        .withColumn(
            "quiet_after",
            micros_between("last_ts", lead("first_ts").over(block_window)),
        )
        .withColumn(
            "changes_source",
            col("is_mixed") | (col("source") != lag("source").over(block_window)),
        )
        .withColumn("members_so_far", F.sum("members").over(cumulative_window))
        .withColumn(
            "changes_so_far", count_if("changes_source").over(cumulative_window)
        )
    )
    baseline = expr(
        "struct(first_ts, members_so_far - members AS members, changes_so_far - int(is_mixed) AS changes)"
    )

    def get_session_start(gap: int) -> Column:
        is_session_start = coalesce(col("quiet_before") >= gap * MICROS, lit(True))
        start = last(when(is_session_start, baseline), ignorenulls=True).over(
            cumulative_window
        )
        return struct(lit(gap).alias("gap_seconds"), start.alias("start"))

    return (
        spans.withColumn("starts", array(*map(get_session_start, gaps)))
        .select("*", inline("starts"))
        .filter(f"quiet_after IS NULL OR quiet_after >= gap_seconds * {MICROS}L")
        .selectExpr(
            "fingerprint",
            "block",
            "gap_seconds",
            "start.first_ts",
            "last_ts",
            "source",
            "members_so_far - start.members AS members",
            "changes_so_far > start.changes AS is_mixed",
            "start.members = 0 OR quiet_after IS NULL AS is_at_seam",
        )
    )


def _merge_boundary_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions across blocks. Only each block's first and last sessions need to share a window partition."""
    group_keys = ["fingerprint", "gap_seconds", "block"]
    group_window = Window.partitionBy(*group_keys).orderBy("first_ts")
    idle_micros = micros_between(lag("last_ts").over(group_window), "first_ts")
    return (
        sessions.withColumn("block", when(~col("is_at_seam"), col("block")))
        .withColumn("opens", idle_micros >= col("gap_seconds").cast("long") * MICROS)
        .withColumn("session_no", count_if("opens").over(group_window))
        .groupBy(*group_keys, "session_no")
        .agg(
            F.sum("members").alias("members"),
            expr("any(is_mixed) OR min(source) != max(source) AS is_mixed"),
        )
    )
