-- Per object: lines delivered twice and valid rows that repeat earlier content.
WITH lines AS (
  SELECT DISTINCT * FROM raw_lines
), uploads AS (
  SELECT object_key, upload_id, min(received_at) AS uploaded_at FROM lines GROUP BY object_key, upload_id
), current_upload AS (
  SELECT object_key, upload_id FROM uploads
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
), current_lines AS (
  SELECT l.* FROM lines l JOIN current_upload c USING (object_key, upload_id)
), tokens AS (
  SELECT *, regexp_extract_all(
           regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), '"[^"]*"|[^ \t]+') AS toks
  FROM current_lines
), parsed AS (
  SELECT *, list_transform(toks, lambda t: CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                                           THEN t[2:-2] ELSE t END) AS f
  FROM tokens
), typed AS (
  SELECT *, split_part(object_key, '/raw/', 1) AS dataset,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS amount
  FROM parsed
), checked AS (
  SELECT *, CASE WHEN len(f) = 0 THEN 'blank'
                 WHEN len(f) <> 3 THEN 'field_count'
                 WHEN age IS NULL THEN 'bad_age'
                 WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM typed
), delivered AS (
  SELECT r.object_key, count(*) AS n_rows, count(*) - count(DISTINCT r.line_id) AS n_redelivered
  FROM raw_lines r JOIN current_upload c USING (object_key, upload_id) GROUP BY r.object_key
), content AS (
  SELECT object_key, count(*) AS n_valid, count(*) - count(DISTINCT (f[1], age, amount)) AS n_repeated_content
  FROM checked WHERE reason IS NULL GROUP BY object_key
)
SELECT d.object_key, d.n_rows, d.n_redelivered, coalesce(c.n_valid, 0) AS n_valid,
       coalesce(c.n_repeated_content, 0) AS n_repeated_content
FROM delivered d LEFT JOIN content c USING (object_key)
