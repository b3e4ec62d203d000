-- Every envelope with its place in its session and the session's first envelope.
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
SELECT envelope_id, fingerprint, session_start,
    row_number() OVER in_session AS member_no,
    count(*) OVER (PARTITION BY fingerprint, session_start) AS members,
    first_value(envelope_id) OVER in_session AS kept_id,
    first_value(source) OVER in_session AS kept_source
FROM labelled
WINDOW in_session AS (PARTITION BY fingerprint, session_start ORDER BY arrival_ts, source, envelope_id)
