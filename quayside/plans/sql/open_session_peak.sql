-- The most sessions open at once in each UTC hour in which one starts.
WITH stepped AS (
    SELECT *,
        coalesce(epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER in_order) >= 10000000, true) AS opens
    FROM envelopes
    WINDOW in_order AS (PARTITION BY payload ORDER BY arrival_ts, source, envelope_id)
),
labelled AS (
    SELECT *,
        md5(payload) AS fingerprint,
        max(arrival_ts) FILTER (WHERE opens) OVER (PARTITION BY payload ORDER BY arrival_ts) AS session_start
    FROM stepped
),
sessions AS (
    SELECT epoch_us(session_start) AS opens_at, epoch_us(max(arrival_ts)) + 10000000 AS closes_at
    FROM labelled
    GROUP BY fingerprint, session_start
),
events AS (
    SELECT unnest([opens_at, closes_at, opens_at - opens_at % 3600000000]) AS instant, unnest([1, -1, 0]) AS change
    FROM sessions
),
levels AS (
    SELECT instant, count(*) FILTER (WHERE change = 1) AS started, sum(sum(change)) OVER (ORDER BY instant) AS level
    FROM events
    GROUP BY instant
)
SELECT make_timestamptz(instant - instant % 3600000000) AS hour_start,
    sum(started)::BIGINT AS started,
    max(level)::BIGINT AS peak_open,
    make_timestamptz(first(instant ORDER BY level DESC, instant)) AS peak_at
FROM levels
GROUP BY hour_start
HAVING sum(levels.started) > 0
