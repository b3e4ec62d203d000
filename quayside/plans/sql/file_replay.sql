-- The first upload of each stem, and what its lock requires for it to be read.
WITH uploads AS (
    SELECT *,
        regexp_extract(path, '[^/]*$') AS source,
        regexp_replace(source, '\.[^.]*$', '') AS file_key,
        (epoch_us(uploaded_at) + 29999999) // 30000000 * 30000000 AS poll_micros
    FROM landing_files
    WHERE octet_length(content) > 0
),
admitted AS (
    SELECT *
    FROM uploads
    QUALIFY row_number() OVER (
        PARTITION BY file_key ORDER BY poll_micros, path, uploaded_at DESC, upload_id DESC) = 1
)
SELECT file_key, upload_id, path AS file_path, octet_length(content) AS size_bytes,
    CASE WHEN lock_name IS NULL THEN 'next_poll' WHEN held THEN 'new_claim_dir' ELSE 'relaunch' END AS admitted_by
FROM admitted
LEFT JOIN file_claims ON lock_name = file_key || '.lock' AND claim_dir = 'main'
