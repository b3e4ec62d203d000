-- Pairs of sources that share three records or more, and half of the smaller one's, fillers aside.
WITH holdings AS (
    SELECT *
    FROM (SELECT DISTINCT source, payload FROM envelopes)
    QUALIFY count(*) OVER (PARTITION BY payload) <= 20
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS records FROM holdings
),
pairs AS (
    SELECT a.source AS source_a, b.source AS source_b, a.records AS records_a, b.records AS records_b,
        count(*) AS shared
    FROM sized AS a
    JOIN sized AS b ON a.payload = b.payload AND a.source < b.source
    GROUP BY ALL
    HAVING shared >= 3 AND 2 * shared >= least(records_a, records_b)
)
SELECT *, shared / least(records_a, records_b) AS containment
FROM pairs
