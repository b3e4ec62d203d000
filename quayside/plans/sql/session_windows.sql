-- The sessions of each payload under a gap of 10 seconds.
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
)
SELECT fingerprint, session_start, max(arrival_ts) + INTERVAL 10 SECOND AS session_end,
    count(*) AS members, count(DISTINCT source) AS sources
FROM labelled
GROUP BY fingerprint, session_start
