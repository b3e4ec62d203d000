-- The first upload of each stem that no held lock of the live job covers.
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
SELECT file_key, upload_id, path AS file_path, make_timestamptz(poll_micros) AS poll_ts
FROM admitted
WHERE file_key || '.lock' NOT IN (SELECT lock_name FROM file_claims WHERE claim_dir = 'main' AND held)
