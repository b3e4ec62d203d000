-- The sessions that each candidate gap would form.
WITH gaps AS (
    SELECT unnest([1, 5, 10, 30, 60, 300, 3600, 86400]) AS gap_seconds
),
stepped AS (
    SELECT *, epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER in_order) AS quiet_micros
    FROM envelopes
    WINDOW in_order AS (PARTITION BY payload ORDER BY arrival_ts, envelope_id)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE quiet_micros // 1000000 >= gap_seconds) OVER in_time AS session_no
    FROM (SELECT *, unnest((SELECT list(gap_seconds) FROM gaps)) AS gap_seconds FROM stepped)
    WINDOW in_time AS (PARTITION BY gap_seconds, payload ORDER BY arrival_ts)
),
sessions AS (
    SELECT gap_seconds, count(*) AS members, count(DISTINCT source) AS sources
    FROM numbered
    GROUP BY gap_seconds, payload, session_no
)
SELECT gap_seconds,
    count(members) AS kept,
    coalesce(sum(members - 1), 0)::BIGINT AS removed,
    count(*) FILTER (WHERE sources > 1) AS cross_file_sessions,
    coalesce(max(members), 0) AS largest_session
FROM gaps
LEFT JOIN sessions USING (gap_seconds)
GROUP BY gap_seconds
