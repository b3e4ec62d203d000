"""Metrics for tuning the session gap and allowed lateness, and for sizing session state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from quayside.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    floor_time,
    micros_between,
    utc_day,
)
from quayside.operators.hot_keys import with_previous_row
from quayside.operators.json_records import with_fingerprint
from quayside.operators.sessions import Sessionizer
from quayside.options import DEFAULT_GAP_SECONDS

REPEAT_PERCENTILES = (50, 75, 90, 95, 99)
DELAY_PERCENTILES = (50, 90, 99)

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2_000


def peak_open_sessions(
    envelopes: DataFrame, sessions: Sessionizer = Sessionizer()
) -> DataFrame:
    """Return sessions started, peak concurrency and peak time for each UTC hour in which a session starts.

    Sessions are split at minute boundaries and reopened in each minute they overlap. Each minute can
    then be processed independently, which avoids a global running total.
    """
    deltas = (
        _session_deltas_by_minute(
            sessions.spans(with_fingerprint(envelopes)), sessions.gap_seconds
        )
        .groupBy("minute", "instant")
        .agg(F.sum("change").alias("change"), count_if("starts").alias("started"))
    )
    return (
        deltas.withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("minute").orderBy("instant")),
        )
        .groupBy(floor_time(timestamp_micros("minute"), HOUR).alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            expr(
                "timestamp_micros(min_by(instant, struct(-open, instant))) AS peak_at"
            ),
        )
        .filter("started > 0")
    )


def _session_deltas_by_minute(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Return session open (+1) and close (-1) events within each minute, timestamped in epoch microseconds.

    Each span is exploded into every minute in which it keeps its session open, then compared with adjacent spans.
    """
    minute_micros = MINUTE * MICROS
    minute_window = Window.partitionBy("fingerprint", "minute").orderBy("since")
    start_micros = unix_micros("first_ts")
    end_micros = unix_micros("last_ts") + gap_seconds * MICROS
    deltas_expr = """stack(2,
        greatest(since, minute), int(opens), opens AND since >= minute,
        until, -int(closes), false) AS (instant, change, starts)"""
    return (
        spans.withColumns({"since": start_micros, "until": end_micros})
        .withColumn(
            "minute",
            expr(
                f"explode(sequence(since - pmod(since, {minute_micros}), until - 1, {minute_micros}))"
            ),
        )
        .withColumn(
            "opens",
            coalesce(lag("until").over(minute_window) <= col("since"), lit(True)),
        )
        .withColumn(
            "closes",
            coalesce(lead("since").over(minute_window) >= col("until"), lit(True)),
        )
        .selectExpr("minute", deltas_expr)
        .filter(f"change != 0 AND instant < minute + {minute_micros}")
    )


def estimate_duplicate_intervals(
    envelopes: DataFrame, percentiles: Sequence[int] = REPEAT_PERCENTILES
) -> DataFrame:
    """Estimate per-feed percentiles of the interval between consecutive arrivals of the same payload."""
    arrivals = with_fingerprint(envelopes).select(
        "fingerprint", "feed", "arrival_ts", "envelope_id"
    )
    lagged_arrivals = with_previous_row(
        arrivals, "fingerprint", ["arrival_ts", "envelope_id"], ["arrival_ts"]
    )
    interval = micros_between("previous.arrival_ts", "arrival_ts")
    estimates = percentile_approx(
        interval, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        lagged_arrivals.filter("previous IS NOT NULL")
        .groupBy("feed")
        .agg(
            count("*").alias("repeats"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("feed", "repeats", explode("estimates").alias("pct", "interval_micros"))
        .select("feed", "pct", "repeats", "interval_micros")
    )


def compute_delivery_delays(
    envelopes: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Summarize the latency from record arrival to stream delivery per UTC arrival day."""
    delay = micros_between("arrival_ts", "delivered_at")
    estimates = percentile_approx(
        delay, [pct / 100 for pct in DELAY_PERCENTILES], QUANTILE_ACCURACY
    )
    return envelopes.groupBy(utc_day("arrival_ts").alias("arrival_day")).agg(
        count("*").alias("records"),
        count_if(delay >= gap_seconds * MICROS).alias("over_gap"),
        F.max(delay).alias("max_micros"),
        *[
            estimates[i].alias(f"p{pct}_micros")
            for i, pct in enumerate(DELAY_PERCENTILES)
        ],
    )
