-- Each path that matches */*/*.csv, as the first poll to see it finds it.
WITH uploads AS (
    SELECT *, make_timestamptz((epoch_us(uploaded_at) + 29999999) // 30000000 * 30000000) AS poll_ts
    FROM landing_files
    WHERE octet_length(content) > 0 AND regexp_full_match(path, '[^/]*/[^/]*/[^/]*\.csv')
)
SELECT path, poll_ts, octet_length(content) AS size_bytes
FROM uploads
QUALIFY row_number() OVER (PARTITION BY path ORDER BY poll_ts, uploaded_at DESC, upload_id DESC) = 1
