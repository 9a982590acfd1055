-- The test annotations and all rows that they depend on.
WITH selected AS (
    FROM annotations WHERE split_name = 'test'
), its_categories AS (
    FROM categories WHERE category_id IN (SELECT category_id FROM selected)
        OR category_id IN (SELECT unnest(category_ids) FROM selected)
), its_assets AS (
    FROM assets WHERE asset_id IN (SELECT asset_id FROM selected)
), its_sensors AS (
    FROM sensors WHERE sensor_id IN (SELECT unnest(sensor_id) FROM its_assets)
), its_datasets AS (
    FROM dataset_info WHERE data_name IN (SELECT data_name FROM its_assets)
), its_licenses AS (
    FROM licenses WHERE license_id IN (SELECT license_id FROM its_datasets)
)
SELECT 'annotations' AS table_name, annotation_id AS row_key FROM selected
UNION SELECT 'categories', category_id::VARCHAR FROM its_categories
UNION SELECT 'assets', asset_id::VARCHAR FROM its_assets
UNION SELECT 'sensors', sensor_id::VARCHAR FROM its_sensors
UNION SELECT 'dataset_info', dataset_id::VARCHAR FROM its_datasets
UNION SELECT 'licenses', license_id::VARCHAR FROM its_licenses
