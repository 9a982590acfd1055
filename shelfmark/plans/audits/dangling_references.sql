-- The values of each referring column that its target lacks.
WITH dangling (source_column, missing_value) AS (
    SELECT 'annotations.asset_id', held::VARCHAR
        FROM (SELECT asset_id AS held FROM annotations)
        ANTI JOIN assets ON held = asset_id
    UNION ALL SELECT 'splits.asset_ids', held::VARCHAR
        FROM (SELECT unnest(list_distinct(asset_ids)) AS held FROM splits)
        ANTI JOIN assets ON held = asset_id
    UNION ALL SELECT 'annotations.category_id', held::VARCHAR
        FROM (SELECT category_id AS held FROM annotations)
        ANTI JOIN categories ON held = category_id
    UNION ALL SELECT 'annotations.category_ids', held::VARCHAR
        FROM (SELECT unnest(list_distinct(category_ids)) AS held FROM annotations)
        ANTI JOIN categories ON held = category_id
    UNION ALL SELECT 'assets.sensor_id', held::VARCHAR
        FROM (SELECT unnest(list_distinct(sensor_id)) AS held FROM assets)
        ANTI JOIN sensors ON held = sensor_id
    UNION ALL SELECT 'assets.data_name', held::VARCHAR
        FROM (SELECT data_name AS held FROM assets)
        ANTI JOIN dataset_info ON held = data_name
    UNION ALL SELECT 'import_user.dataset_name', held::VARCHAR
        FROM (SELECT dataset_name AS held FROM import_user)
        ANTI JOIN dataset_info ON held = data_name
    UNION ALL SELECT 'splits.dataset_id', held::VARCHAR
        FROM (SELECT dataset_id AS held FROM splits)
        ANTI JOIN dataset_info ON held = dataset_id
    UNION ALL SELECT 'dataset_info.license_id', held::VARCHAR
        FROM (SELECT license_id AS held FROM dataset_info)
        ANTI JOIN licenses ON held = license_id
    UNION ALL SELECT 'import_user.username', held::VARCHAR
        FROM (SELECT username AS held FROM import_user)
        ANTI JOIN annotate_user ON held = username
)
SELECT source_column, missing_value, count(*) AS row_count
FROM dangling
WHERE missing_value IS NOT NULL
GROUP BY source_column, missing_value
