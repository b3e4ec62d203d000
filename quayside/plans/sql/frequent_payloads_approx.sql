-- The payloads that make up a thousandth of all envelopes or more.
SELECT payload, md5(payload) AS fingerprint, count(*) AS count_estimate
FROM envelopes
GROUP BY payload
HAVING 1000 * count(*) >= (SELECT count(*) FROM envelopes)
