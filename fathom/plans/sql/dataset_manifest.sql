-- Per stored path: latest kind, step, producing job id, document count and insert times.
WITH docs AS (
  SELECT DISTINCT * FROM lineage_records WHERE minio_path IS NOT NULL
), latest AS (
  SELECT * FROM docs
  QUALIFY row_number() OVER (PARTITION BY minio_path ORDER BY inserted_at DESC, record_id DESC) = 1
), latest_job AS (
  SELECT minio_path, job_json FROM docs WHERE job_json IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY minio_path ORDER BY inserted_at DESC, record_id DESC) = 1
), history AS (
  SELECT minio_path, count(*) AS n_records, min(inserted_at) AS first_inserted_at,
         max(inserted_at) AS last_inserted_at
  FROM docs GROUP BY minio_path
), last_segment AS (
  SELECT l.*, string_split(minio_path, '/')[-1] AS seg FROM latest l
)
SELECT s.minio_path, s.database_name, s.collection_name, s.directory_kind,
       coalesce(
         CASE WHEN contains(s.seg, '-') AND regexp_full_match(string_split(s.seg, '-')[-1], '[0-9]+')
              THEN TRY_CAST(string_split(s.seg, '-')[-1] AS INTEGER) END,
         CASE WHEN s.seg = 'raw' AND regexp_full_match(trim(s.for_job_step), '[0-9]+')
              THEN TRY_CAST(trim(s.for_job_step) AS INTEGER) END) AS step,
       CASE WHEN json_type(j.job_json, '$.id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(j.job_json, '$.id') AS BIGINT) END AS job_id,
       h.n_records, h.first_inserted_at, h.last_inserted_at
FROM last_segment s JOIN history h USING (minio_path) LEFT JOIN latest_job j USING (minio_path)
