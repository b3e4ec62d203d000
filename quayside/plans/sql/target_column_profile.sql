-- The kinds of values in each column of the target.
WITH names AS (
    SELECT unnest(['source', 'first', 'second', 'third']) AS column_name
),
tallies AS (
    SELECT column_name, cell, count(*) AS copies
    FROM target_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (source, "first", "second", third))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (WHERE cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(copies) FILTER (WHERE cell = ''), 0)::BIGINT AS empty_count,
    coalesce(sum(copies) FILTER (WHERE starts_with(cell, ' ') OR ends_with(cell, ' ')), 0)::BIGINT AS padded_count,
    coalesce(sum(copies) FILTER (WHERE regexp_matches(cell, '[^\x00-\x7F]')), 0)::BIGINT AS non_ascii_count,
    count(cell) AS distinct_count,
    max(length(cell)) AS max_length,
    first(cell ORDER BY copies DESC, cell) FILTER (WHERE cell IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (WHERE cell IS NOT NULL), 0) AS top_count
FROM names
LEFT JOIN tallies USING (column_name)
GROUP BY column_name
