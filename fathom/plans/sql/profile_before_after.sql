-- Column profiles of samples as loaded and after cleaning.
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
), cleaned AS (
  SELECT DISTINCT * FROM normalized WHERE sample_id IS NOT NULL AND dataset IS NOT NULL AND vessel IS NOT NULL AND vessel_class IS NOT NULL AND site IS NOT NULL AND collected_at IS NOT NULL AND depth_m IS NOT NULL AND temperature IS NOT NULL AND salinity IS NOT NULL AND ph IS NOT NULL AND oxygen IS NOT NULL AND nitrate IS NOT NULL AND turbidity IS NOT NULL AND quality IS NOT NULL AND yield_kg IS NOT NULL
)
SELECT 'loaded' AS stage, * FROM (
SELECT 'sample_id' AS column_name, count(sample_id) AS n_values, count(*) - count(sample_id) AS n_null,
       count(DISTINCT sample_id) AS n_distinct, min(CASE WHEN isfinite(sample_id::DOUBLE) THEN sample_id::DOUBLE END) AS min_value, max(CASE WHEN isfinite(sample_id::DOUBLE) THEN sample_id::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(sample_id::DOUBLE) THEN sample_id::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'dataset' AS column_name, count(dataset) AS n_values, count(*) - count(dataset) AS n_null,
       count(DISTINCT dataset) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM samples
UNION ALL
SELECT 'vessel' AS column_name, count(vessel) AS n_values, count(*) - count(vessel) AS n_null,
       count(DISTINCT vessel) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM samples
UNION ALL
SELECT 'vessel_class' AS column_name, count(vessel_class) AS n_values, count(*) - count(vessel_class) AS n_null,
       count(DISTINCT vessel_class) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM samples
UNION ALL
SELECT 'site' AS column_name, count(site) AS n_values, count(*) - count(site) AS n_null,
       count(DISTINCT site) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM samples
UNION ALL
SELECT 'collected_at' AS column_name, count(collected_at) AS n_values, count(*) - count(collected_at) AS n_null,
       count(DISTINCT collected_at) AS n_distinct, min(CASE WHEN isfinite(epoch_us(collected_at) / 1000000.0) THEN epoch_us(collected_at) / 1000000.0 END) AS min_value, max(CASE WHEN isfinite(epoch_us(collected_at) / 1000000.0) THEN epoch_us(collected_at) / 1000000.0 END) AS max_value, avg(CASE WHEN isfinite(epoch_us(collected_at) / 1000000.0) THEN epoch_us(collected_at) / 1000000.0 END) AS mean
FROM samples
UNION ALL
SELECT 'depth_m' AS column_name, count(depth_m) AS n_values, count(*) - count(depth_m) AS n_null,
       count(DISTINCT depth_m) AS n_distinct, min(CASE WHEN isfinite(depth_m::DOUBLE) THEN depth_m::DOUBLE END) AS min_value, max(CASE WHEN isfinite(depth_m::DOUBLE) THEN depth_m::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(depth_m::DOUBLE) THEN depth_m::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'temperature' AS column_name, count(temperature) AS n_values, count(*) - count(temperature) AS n_null,
       count(DISTINCT temperature) AS n_distinct, min(CASE WHEN isfinite(temperature::DOUBLE) THEN temperature::DOUBLE END) AS min_value, max(CASE WHEN isfinite(temperature::DOUBLE) THEN temperature::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(temperature::DOUBLE) THEN temperature::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'salinity' AS column_name, count(salinity) AS n_values, count(*) - count(salinity) AS n_null,
       count(DISTINCT salinity) AS n_distinct, min(CASE WHEN isfinite(salinity::DOUBLE) THEN salinity::DOUBLE END) AS min_value, max(CASE WHEN isfinite(salinity::DOUBLE) THEN salinity::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(salinity::DOUBLE) THEN salinity::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'ph' AS column_name, count(ph) AS n_values, count(*) - count(ph) AS n_null,
       count(DISTINCT ph) AS n_distinct, min(CASE WHEN isfinite(ph::DOUBLE) THEN ph::DOUBLE END) AS min_value, max(CASE WHEN isfinite(ph::DOUBLE) THEN ph::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(ph::DOUBLE) THEN ph::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'oxygen' AS column_name, count(oxygen) AS n_values, count(*) - count(oxygen) AS n_null,
       count(DISTINCT oxygen) AS n_distinct, min(CASE WHEN isfinite(oxygen::DOUBLE) THEN oxygen::DOUBLE END) AS min_value, max(CASE WHEN isfinite(oxygen::DOUBLE) THEN oxygen::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(oxygen::DOUBLE) THEN oxygen::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'nitrate' AS column_name, count(nitrate) AS n_values, count(*) - count(nitrate) AS n_null,
       count(DISTINCT nitrate) AS n_distinct, min(CASE WHEN isfinite(nitrate::DOUBLE) THEN nitrate::DOUBLE END) AS min_value, max(CASE WHEN isfinite(nitrate::DOUBLE) THEN nitrate::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(nitrate::DOUBLE) THEN nitrate::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'turbidity' AS column_name, count(turbidity) AS n_values, count(*) - count(turbidity) AS n_null,
       count(DISTINCT turbidity) AS n_distinct, min(CASE WHEN isfinite(turbidity::DOUBLE) THEN turbidity::DOUBLE END) AS min_value, max(CASE WHEN isfinite(turbidity::DOUBLE) THEN turbidity::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(turbidity::DOUBLE) THEN turbidity::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'quality' AS column_name, count(quality) AS n_values, count(*) - count(quality) AS n_null,
       count(DISTINCT quality) AS n_distinct, min(CASE WHEN isfinite(quality::DOUBLE) THEN quality::DOUBLE END) AS min_value, max(CASE WHEN isfinite(quality::DOUBLE) THEN quality::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(quality::DOUBLE) THEN quality::DOUBLE END) AS mean
FROM samples
UNION ALL
SELECT 'yield_kg' AS column_name, count(yield_kg) AS n_values, count(*) - count(yield_kg) AS n_null,
       count(DISTINCT yield_kg) AS n_distinct, min(CASE WHEN isfinite(yield_kg::DOUBLE) THEN yield_kg::DOUBLE END) AS min_value, max(CASE WHEN isfinite(yield_kg::DOUBLE) THEN yield_kg::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(yield_kg::DOUBLE) THEN yield_kg::DOUBLE END) AS mean
FROM samples
)
UNION ALL
SELECT 'cleaned' AS stage, * FROM (
SELECT 'sample_id' AS column_name, count(sample_id) AS n_values, count(*) - count(sample_id) AS n_null,
       count(DISTINCT sample_id) AS n_distinct, min(CASE WHEN isfinite(sample_id::DOUBLE) THEN sample_id::DOUBLE END) AS min_value, max(CASE WHEN isfinite(sample_id::DOUBLE) THEN sample_id::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(sample_id::DOUBLE) THEN sample_id::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'dataset' AS column_name, count(dataset) AS n_values, count(*) - count(dataset) AS n_null,
       count(DISTINCT dataset) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM cleaned
UNION ALL
SELECT 'vessel' AS column_name, count(vessel) AS n_values, count(*) - count(vessel) AS n_null,
       count(DISTINCT vessel) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM cleaned
UNION ALL
SELECT 'vessel_class' AS column_name, count(vessel_class) AS n_values, count(*) - count(vessel_class) AS n_null,
       count(DISTINCT vessel_class) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM cleaned
UNION ALL
SELECT 'site' AS column_name, count(site) AS n_values, count(*) - count(site) AS n_null,
       count(DISTINCT site) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean
FROM cleaned
UNION ALL
SELECT 'collected_at' AS column_name, count(collected_at) AS n_values, count(*) - count(collected_at) AS n_null,
       count(DISTINCT collected_at) AS n_distinct, min(CASE WHEN isfinite(epoch_us(collected_at) / 1000000.0) THEN epoch_us(collected_at) / 1000000.0 END) AS min_value, max(CASE WHEN isfinite(epoch_us(collected_at) / 1000000.0) THEN epoch_us(collected_at) / 1000000.0 END) AS max_value, avg(CASE WHEN isfinite(epoch_us(collected_at) / 1000000.0) THEN epoch_us(collected_at) / 1000000.0 END) AS mean
FROM cleaned
UNION ALL
SELECT 'depth_m' AS column_name, count(depth_m) AS n_values, count(*) - count(depth_m) AS n_null,
       count(DISTINCT depth_m) AS n_distinct, min(CASE WHEN isfinite(depth_m::DOUBLE) THEN depth_m::DOUBLE END) AS min_value, max(CASE WHEN isfinite(depth_m::DOUBLE) THEN depth_m::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(depth_m::DOUBLE) THEN depth_m::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'temperature' AS column_name, count(temperature) AS n_values, count(*) - count(temperature) AS n_null,
       count(DISTINCT temperature) AS n_distinct, min(CASE WHEN isfinite(temperature::DOUBLE) THEN temperature::DOUBLE END) AS min_value, max(CASE WHEN isfinite(temperature::DOUBLE) THEN temperature::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(temperature::DOUBLE) THEN temperature::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'salinity' AS column_name, count(salinity) AS n_values, count(*) - count(salinity) AS n_null,
       count(DISTINCT salinity) AS n_distinct, min(CASE WHEN isfinite(salinity::DOUBLE) THEN salinity::DOUBLE END) AS min_value, max(CASE WHEN isfinite(salinity::DOUBLE) THEN salinity::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(salinity::DOUBLE) THEN salinity::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'ph' AS column_name, count(ph) AS n_values, count(*) - count(ph) AS n_null,
       count(DISTINCT ph) AS n_distinct, min(CASE WHEN isfinite(ph::DOUBLE) THEN ph::DOUBLE END) AS min_value, max(CASE WHEN isfinite(ph::DOUBLE) THEN ph::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(ph::DOUBLE) THEN ph::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'oxygen' AS column_name, count(oxygen) AS n_values, count(*) - count(oxygen) AS n_null,
       count(DISTINCT oxygen) AS n_distinct, min(CASE WHEN isfinite(oxygen::DOUBLE) THEN oxygen::DOUBLE END) AS min_value, max(CASE WHEN isfinite(oxygen::DOUBLE) THEN oxygen::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(oxygen::DOUBLE) THEN oxygen::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'nitrate' AS column_name, count(nitrate) AS n_values, count(*) - count(nitrate) AS n_null,
       count(DISTINCT nitrate) AS n_distinct, min(CASE WHEN isfinite(nitrate::DOUBLE) THEN nitrate::DOUBLE END) AS min_value, max(CASE WHEN isfinite(nitrate::DOUBLE) THEN nitrate::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(nitrate::DOUBLE) THEN nitrate::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'turbidity' AS column_name, count(turbidity) AS n_values, count(*) - count(turbidity) AS n_null,
       count(DISTINCT turbidity) AS n_distinct, min(CASE WHEN isfinite(turbidity::DOUBLE) THEN turbidity::DOUBLE END) AS min_value, max(CASE WHEN isfinite(turbidity::DOUBLE) THEN turbidity::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(turbidity::DOUBLE) THEN turbidity::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'quality' AS column_name, count(quality) AS n_values, count(*) - count(quality) AS n_null,
       count(DISTINCT quality) AS n_distinct, min(CASE WHEN isfinite(quality::DOUBLE) THEN quality::DOUBLE END) AS min_value, max(CASE WHEN isfinite(quality::DOUBLE) THEN quality::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(quality::DOUBLE) THEN quality::DOUBLE END) AS mean
FROM cleaned
UNION ALL
SELECT 'yield_kg' AS column_name, count(yield_kg) AS n_values, count(*) - count(yield_kg) AS n_null,
       count(DISTINCT yield_kg) AS n_distinct, min(CASE WHEN isfinite(yield_kg::DOUBLE) THEN yield_kg::DOUBLE END) AS min_value, max(CASE WHEN isfinite(yield_kg::DOUBLE) THEN yield_kg::DOUBLE END) AS max_value, avg(CASE WHEN isfinite(yield_kg::DOUBLE) THEN yield_kg::DOUBLE END) AS mean
FROM cleaned
)
