-- The highest value of each id column, and the id after it.
WITH highest (table_name, column_name, max_value) AS (
    SELECT 'assets', 'asset_id', max(asset_id) FROM assets
    UNION ALL SELECT 'annotations', 'asset_id', max(asset_id) FROM annotations
    UNION ALL SELECT 'branch_edits', 'asset_id', max(asset_id) FROM branch_edits
    UNION ALL SELECT 'categories', 'category_id', max(category_id) FROM categories
    UNION ALL SELECT 'dataset_info', 'dataset_id', max(dataset_id) FROM dataset_info
    UNION ALL SELECT 'sensors', 'sensor_id', max(sensor_id) FROM sensors
    UNION ALL SELECT 'licenses', 'license_id', max(license_id) FROM licenses
    UNION ALL SELECT 'table_snapshots', 'snapshot_id', max(snapshot_id) FROM table_snapshots
)
SELECT *, TRY_CAST(coalesce(max_value::HUGEINT + 1, 0) AS BIGINT) AS next_id
FROM highest
