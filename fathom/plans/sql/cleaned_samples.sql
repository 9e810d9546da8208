-- Cleaned samples: trimmed text, empty text and non-finite numbers as null,
-- rows with a null dropped, each distinct row once.
WITH normalized AS (
SELECT sample_id,
       nullif(regexp_replace(dataset, '^\s+|\s+$', '', 'g'), '') AS dataset,
       nullif(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '') AS vessel,
       nullif(regexp_replace(vessel_class, '^\s+|\s+$', '', 'g'), '') AS vessel_class,
       nullif(regexp_replace(site, '^\s+|\s+$', '', 'g'), '') AS site,
       collected_at,
       depth_m,
       CASE WHEN isnan(temperature) OR isinf(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(salinity) OR isinf(salinity) THEN NULL ELSE salinity END AS salinity,
       CASE WHEN isnan(ph) OR isinf(ph) THEN NULL ELSE ph END AS ph,
       CASE WHEN isnan(oxygen) OR isinf(oxygen) THEN NULL ELSE oxygen END AS oxygen,
       CASE WHEN isnan(nitrate) OR isinf(nitrate) THEN NULL ELSE nitrate END AS nitrate,
       CASE WHEN isnan(turbidity) OR isinf(turbidity) THEN NULL ELSE turbidity END AS turbidity,
       quality,
       CASE WHEN isnan(yield_kg) OR isinf(yield_kg) THEN NULL ELSE yield_kg END AS yield_kg
FROM samples
)
SELECT DISTINCT * FROM normalized
WHERE sample_id IS NOT NULL AND dataset IS NOT NULL AND vessel IS NOT NULL AND vessel_class IS NOT NULL AND site IS NOT NULL AND collected_at IS NOT NULL AND depth_m IS NOT NULL AND temperature IS NOT NULL AND salinity IS NOT NULL AND ph IS NOT NULL AND oxygen IS NOT NULL AND nitrate IS NOT NULL AND turbidity IS NOT NULL AND quality IS NOT NULL AND yield_kg IS NOT NULL
