-- The rows that no other row names.
SELECT 'assets' AS table_name, asset_id AS row_id FROM assets ANTI JOIN annotations USING (asset_id)
UNION SELECT 'categories', category_id FROM categories
    ANTI JOIN (SELECT category_id FROM annotations UNION SELECT unnest(category_ids) FROM annotations)
    USING (category_id)
UNION SELECT 'sensors', sensor_id FROM sensors
    ANTI JOIN (SELECT unnest(sensor_id) AS sensor_id FROM assets) USING (sensor_id)
UNION SELECT 'dataset_info', dataset_id FROM dataset_info ANTI JOIN assets USING (data_name)
UNION SELECT 'licenses', license_id FROM licenses ANTI JOIN dataset_info USING (license_id)
