-- Rows per table and partition value.
SELECT table_name, nullif(partition_value, '') AS partition_value, count(*) AS row_count
FROM (
    SELECT 'dataset_info' AS table_name, data_name AS partition_value FROM dataset_info
    UNION ALL SELECT 'licenses', NULL FROM licenses
    UNION ALL SELECT 'sensors', NULL FROM sensors
    UNION ALL SELECT 'assets', data_name FROM assets
    UNION ALL SELECT 'categories', domain FROM categories
    UNION ALL SELECT 'annotations', annotation_type FROM annotations
    UNION ALL SELECT 'splits', dataset_id::VARCHAR FROM splits
    UNION ALL SELECT 'annotate_user', NULL FROM annotate_user
    UNION ALL SELECT 'import_user', NULL FROM import_user
)
GROUP BY ALL
