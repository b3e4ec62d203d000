-- Admitted uploads whose bytes equal those of an earlier one.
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
SELECT upload_id,
    first_value(upload_id) OVER twins AS original_id,
    md5(content) AS content_md5,
    octet_length(content) AS size_bytes,
    (poll_micros - first_value(poll_micros) OVER twins) // 1000000 AS seconds_later,
    poll_micros > lag(poll_micros) OVER twins AS written_again
FROM admitted
WINDOW twins AS (PARTITION BY content ORDER BY poll_micros, source)
QUALIFY row_number() OVER twins > 1
