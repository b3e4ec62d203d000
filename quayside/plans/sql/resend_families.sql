-- Each source with all the sources that a chain of overlaps leads to.
WITH RECURSIVE holdings AS (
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
),
links AS (
    SELECT source_a AS here, source_b AS there FROM pairs UNION ALL SELECT source_b, source_a FROM pairs
),
sources AS (
    SELECT source AS member, min(arrival_ts) AS first_seen FROM envelopes GROUP BY source
),
reached AS (
    SELECT member AS source, member FROM sources
    UNION
    SELECT source, there FROM reached JOIN links ON here = member
)
SELECT source, min(member) AS family, count(*) AS family_size, first(member ORDER BY first_seen, member) AS original
FROM reached
JOIN sources USING (member)
GROUP BY source
