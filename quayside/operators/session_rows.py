"""Operations that require assigning every row to its session.

Most fingerprints have few rows and are sessionized with a single shuffle and sort. For hot
fingerprints, sessions are computed from pre-aggregated spans and joined back to the rows across many tasks.
Hot-key detection scans the input several times, so pass a narrow, materialized table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, row_number, struct

from quayside.operators.hot_keys import HotKeys, get_shuffle_partitions
from quayside.operators.sessions import Sessionizer
from quayside.operators.skew import join_salted, with_salt, collect_salts

_SESSION_KEYS = ("fingerprint", "session_start")


def aggregate_sessions(
    rows: DataFrame, sessionizer: Sessionizer, *aggregates: Column
) -> DataFrame:
    """Compute arbitrary aggregates per session, including distinct counts."""
    return HotKeys(rows, "fingerprint").apply(
        ordinary=lambda df: _label_by_sorting(df, sessionizer)
        .groupBy(*_SESSION_KEYS)
        .agg(*aggregates),
        hot=lambda df: _label_by_joining(df, sessionizer)
        .groupBy(*_SESSION_KEYS)
        .agg(*aggregates),
    )


def number_session_rows(rows: DataFrame, sessionizer: Sessionizer) -> DataFrame:
    """Add ``session_start``, row number ``member_no``, row count ``members`` and the first row's sort key, ``kept``."""
    hot_keys = HotKeys(rows, "fingerprint", sessionizer.order)
    columns = [*rows.columns, "session_start", "member_no", "members", "kept"]
    return hot_keys.apply(
        ordinary=lambda df: _number_by_sorting(df, sessionizer).select(columns),
        hot=lambda df: _number_by_slice(hot_keys.with_slice(df), sessionizer).select(
            columns
        ),
    )


def _label_by_sorting(rows: DataFrame, sessionizer: Sessionizer) -> DataFrame:
    return sessionizer.label_within(
        rows.withColumns(dict.fromkeys(["first_ts", "last_ts"], col(sessionizer.time)))
    )


def _label_by_joining(rows: DataFrame, sessionizer: Sessionizer) -> DataFrame:
    salted = with_salt(sessionizer.with_cell(rows), spread_by=sessionizer.ties[-1])
    starts = sessionizer.label(sessionizer.spans(salted, collect_salts())).select(
        *_SESSION_KEYS, "cell", "salts"
    )
    return join_salted(salted, starts, ["fingerprint", "cell"])


def _number_by_sorting(rows: DataFrame, sessionizer: Sessionizer) -> DataFrame:
    session_window = Window.partitionBy(*_SESSION_KEYS).orderBy(*sessionizer.order)
    full_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _label_by_sorting(rows, sessionizer).withColumns(
        {
            "member_no": row_number().over(session_window).cast("long"),
            "members": count("*").over(full_window),
            "kept": first(struct(*sessionizer.order)).over(full_window),
        }
    )


def _number_by_slice(sliced: DataFrame, sessionizer: Sessionizer) -> DataFrame:
    """Number each row by adding its rank within its session segment to the row count of earlier segments.

    Sessions are segmented by both slice and cell, so even a burst at a single timestamp is split up.
    """
    keys = ["fingerprint", "cell", "slice"]
    bucketed = sessionizer.with_cell(sliced)
    segments = bucketed.groupBy(*keys).agg(
        *sessionizer.extent(), F.min(struct(*sessionizer.order)).alias("lowest")
    )

    session_window = Window.partitionBy(*_SESSION_KEYS).orderBy("cell", "slice")
    running_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_stats = sessionizer.label(segments).select(
        *keys,
        "session_start",
        (F.sum("members").over(running_window) - col("members")).alias(
            "members_before"
        ),
        F.sum("members").over(full_window).alias("members"),
        first("lowest").over(full_window).alias("kept"),
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sessionizer.order))
    joined = bucketed.repartition(get_shuffle_partitions(sliced), *keys).join(
        segment_stats, keys
    )
    return joined.withColumn("member_no", col("members_before") + rank)
