-- The first envelope of each payload, and the number of all its copies.
SELECT md5(payload) AS fingerprint, envelope_id, source, arrival_ts, count(*) OVER (PARTITION BY payload) AS copies
FROM envelopes
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY arrival_ts, source, envelope_id) = 1
