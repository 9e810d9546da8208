-- Per object: the current upload, its time, the versions, its lines and the lines it replaces.
WITH lines AS (
  SELECT DISTINCT * FROM raw_lines
), uploads AS (
  SELECT object_key, upload_id, min(received_at) AS uploaded_at, count(DISTINCT line_no) AS n_lines
  FROM lines GROUP BY object_key, upload_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) AS rn FROM uploads
)
SELECT object_key,
       max(upload_id) FILTER (WHERE rn = 1) AS current_upload_id,
       max(uploaded_at) FILTER (WHERE rn = 1) AS uploaded_at,
       count(*) AS n_versions,
       max(n_lines) FILTER (WHERE rn = 1) AS n_lines,
       coalesce(sum(n_lines) FILTER (WHERE rn > 1), 0)::BIGINT AS n_replaced_lines
FROM ranked GROUP BY object_key
