-- Jobs with no final-state poll, with their latest poll.
WITH polls AS (
  SELECT DISTINCT * FROM service_updates
), latest AS (
  SELECT job_id, service, status, reported_at FROM polls
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY reported_at DESC, update_id DESC) = 1
), agg AS (
  SELECT job_id, count(*) AS n_polls,
         bool_or(status IN ('completed', 'complete', 'FINISHED', 'error', 'FAILED')) AS final
  FROM polls GROUP BY job_id
)
SELECT l.job_id, l.service, l.status AS last_status, l.reported_at AS last_reported_at, a.n_polls
FROM latest l JOIN agg a USING (job_id) WHERE NOT a.final
