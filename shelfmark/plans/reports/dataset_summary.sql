-- The counts of each dataset name.
WITH names AS (
    SELECT data_name AS dataset FROM dataset_info UNION SELECT data_name FROM assets
), newest AS (
    FROM dataset_info QUALIFY dataset_id = max(dataset_id) OVER (PARTITION BY data_name)
), files AS (
    SELECT DISTINCT data_name, uri, size_bytes
    FROM assets JOIN stored_objects ON uri = 's3a://' || bucket || '/' || object_name
)
SELECT dataset AS data_name, dataset_id, licenses.name AS license_name,
    count(DISTINCT assets.asset_id) AS asset_count,
    count(DISTINCT annotations.asset_id) AS annotated_assets,
    count(DISTINCT annotation_id) AS annotation_count,
    count(DISTINCT category_id) AS category_count,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM files WHERE files.data_name = dataset) AS stored_bytes,
    min(timestamp) AS first_capture,
    max(timestamp) AS last_capture
FROM names
LEFT JOIN newest ON newest.data_name = dataset
LEFT JOIN licenses USING (license_id)
LEFT JOIN assets ON assets.data_name = dataset
LEFT JOIN annotations ON annotations.asset_id = assets.asset_id
WHERE dataset IS NOT NULL
GROUP BY dataset, dataset_id, licenses.name
