-- Each distinct target row, and how many further copies of it there were.
SELECT source, "first", "second", third, count(*) - 1 AS removed
FROM target_rows
GROUP BY ALL
