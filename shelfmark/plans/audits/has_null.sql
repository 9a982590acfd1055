-- A column holds a null if it has fewer values than the table has rows.
WITH checked (table_name, column_path, has_null) AS (
    SELECT 'annotations', 'annotation_id', count(annotation_id) < count(*) FROM annotations
    UNION ALL SELECT 'annotations', 'asset_id', count(asset_id) < count(*) FROM annotations
    UNION ALL SELECT 'annotations', 'category_id', count(category_id) < count(*) FROM annotations
    UNION ALL SELECT 'annotations', 'geometry.bbox2d.x', count(geometry.bbox2d.x) < count(*) FROM annotations
    UNION ALL SELECT 'assets', 'asset_id', count(asset_id) < count(*) FROM assets
    UNION ALL SELECT 'assets', 'data_name', count(data_name) < count(*) FROM assets
    UNION ALL SELECT 'assets', 'uri', count(uri) < count(*) FROM assets
    UNION ALL SELECT 'assets', 'sensor_id', count(sensor_id) < count(*) FROM assets
    UNION ALL SELECT 'dataset_info', 'dataset_id', count(dataset_id) < count(*) FROM dataset_info
    UNION ALL SELECT 'dataset_info', 'license_id', count(license_id) < count(*) FROM dataset_info
    UNION ALL SELECT 'splits', 'dataset_id', count(dataset_id) < count(*) FROM splits
    UNION ALL SELECT 'splits', 'asset_ids', count(asset_ids) < count(*) FROM splits
)
SELECT * FROM checked
