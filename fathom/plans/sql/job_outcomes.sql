-- Per job: first service, polls, outcome, first final time and duration.
WITH polls AS (
  SELECT DISTINCT * FROM service_updates
), firsts AS (
  SELECT job_id, service, reported_at AS first_reported_at FROM polls
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY reported_at, update_id) = 1
), agg AS (
  SELECT job_id, count(*) AS n_polls,
         bool_or(status IN ('completed', 'complete', 'FINISHED')) AS ok,
         bool_or(status IN ('error', 'FAILED')) AS bad,
         min(reported_at) FILTER (WHERE status IN ('completed', 'complete', 'FINISHED', 'error', 'FAILED')) AS finished_at
  FROM polls GROUP BY job_id
)
SELECT a.job_id, f.service, a.n_polls, f.first_reported_at,
       CASE WHEN ok THEN 'succeeded' WHEN bad THEN 'failed' ELSE 'running' END AS outcome,
       a.finished_at, (epoch_us(a.finished_at) - epoch_us(f.first_reported_at)) / 1000000.0 AS duration_seconds
FROM agg a JOIN firsts f USING (job_id)
