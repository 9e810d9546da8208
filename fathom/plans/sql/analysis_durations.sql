-- Per analysis collection: documents, distinct paths and the span from first to last insert.
WITH docs AS (SELECT DISTINCT * FROM lineage_records)
SELECT database_name, collection_name, count(*) AS n_documents, count(DISTINCT minio_path) AS n_paths,
       min(inserted_at) AS first_at, max(inserted_at) AS last_at,
       (epoch_us(max(inserted_at)) - epoch_us(min(inserted_at))) / 1000000.0 AS span_seconds
FROM docs GROUP BY database_name, collection_name
