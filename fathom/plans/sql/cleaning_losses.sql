-- Per dataset: where cleaning loses rows (given nulls, made nulls, repeats) and what stays.
WITH flagged AS (
  SELECT *, (sample_id IS NULL OR dataset IS NULL OR vessel IS NULL OR vessel_class IS NULL OR site IS NULL OR collected_at IS NULL OR depth_m IS NULL OR temperature IS NULL OR salinity IS NULL OR ph IS NULL OR oxygen IS NULL OR nitrate IS NULL OR turbidity IS NULL OR quality IS NULL OR yield_kg IS NULL) AS given_null FROM samples
), normalized AS (
  SELECT given_null, sample_id, nullif(regexp_replace(dataset, '^\s+|\s+$', '', 'g'), '') AS dataset, nullif(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '') AS vessel, nullif(regexp_replace(vessel_class, '^\s+|\s+$', '', 'g'), '') AS vessel_class, nullif(regexp_replace(site, '^\s+|\s+$', '', 'g'), '') AS site, collected_at, depth_m, CASE WHEN isnan(temperature) OR isinf(temperature) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(salinity) OR isinf(salinity) THEN NULL ELSE salinity END AS salinity, CASE WHEN isnan(ph) OR isinf(ph) THEN NULL ELSE ph END AS ph, CASE WHEN isnan(oxygen) OR isinf(oxygen) THEN NULL ELSE oxygen END AS oxygen, CASE WHEN isnan(nitrate) OR isinf(nitrate) THEN NULL ELSE nitrate END AS nitrate, CASE WHEN isnan(turbidity) OR isinf(turbidity) THEN NULL ELSE turbidity END AS turbidity, quality, CASE WHEN isnan(yield_kg) OR isinf(yield_kg) THEN NULL ELSE yield_kg END AS yield_kg FROM flagged
), per_dataset AS (
  SELECT dataset,
         count(*) AS n_in,
         count(*) FILTER (WHERE given_null) AS n_null_given,
         count(*) FILTER (WHERE NOT given_null AND NOT (sample_id IS NOT NULL AND dataset IS NOT NULL AND vessel IS NOT NULL AND vessel_class IS NOT NULL AND site IS NOT NULL AND collected_at IS NOT NULL AND depth_m IS NOT NULL AND temperature IS NOT NULL AND salinity IS NOT NULL AND ph IS NOT NULL AND oxygen IS NOT NULL AND nitrate IS NOT NULL AND turbidity IS NOT NULL AND quality IS NOT NULL AND yield_kg IS NOT NULL)) AS n_made_null,
         count(*) FILTER (WHERE sample_id IS NOT NULL AND dataset IS NOT NULL AND vessel IS NOT NULL AND vessel_class IS NOT NULL AND site IS NOT NULL AND collected_at IS NOT NULL AND depth_m IS NOT NULL AND temperature IS NOT NULL AND salinity IS NOT NULL AND ph IS NOT NULL AND oxygen IS NOT NULL AND nitrate IS NOT NULL AND turbidity IS NOT NULL AND quality IS NOT NULL AND yield_kg IS NOT NULL) AS n_valid
  FROM normalized GROUP BY dataset
), kept AS (
  SELECT dataset, count(*) AS n_out FROM (SELECT DISTINCT sample_id, dataset, vessel, vessel_class, site, collected_at, depth_m, temperature, salinity, ph, oxygen, nitrate, turbidity, quality, yield_kg FROM normalized WHERE sample_id IS NOT NULL AND dataset IS NOT NULL AND vessel IS NOT NULL AND vessel_class IS NOT NULL AND site IS NOT NULL AND collected_at IS NOT NULL AND depth_m IS NOT NULL AND temperature IS NOT NULL AND salinity IS NOT NULL AND ph IS NOT NULL AND oxygen IS NOT NULL AND nitrate IS NOT NULL AND turbidity IS NOT NULL AND quality IS NOT NULL AND yield_kg IS NOT NULL) GROUP BY dataset
)
SELECT p.dataset, p.n_in, p.n_null_given, p.n_made_null,
       p.n_valid - coalesce(k.n_out, 0) AS n_repeated, coalesce(k.n_out, 0) AS n_out
FROM per_dataset p LEFT JOIN kept k USING (dataset)
