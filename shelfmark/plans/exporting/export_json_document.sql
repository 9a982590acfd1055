-- The members of the document: each table that a non-null link leads to, in order.
WITH selected AS (
    FROM annotations WHERE annotation_type = 'multi_label'
), its_categories AS (
    FROM categories WHERE category_id IN (SELECT category_id FROM selected)
), its_assets AS (
    FROM assets WHERE asset_id IN (SELECT asset_id FROM selected)
), its_sensors AS (
    FROM sensors WHERE sensor_id IN (SELECT unnest(sensor_id) FROM its_assets)
), its_datasets AS (
    FROM dataset_info WHERE data_name IN (SELECT data_name FROM its_assets)
), its_licenses AS (
    FROM licenses WHERE license_id IN (SELECT license_id FROM its_datasets)
), members (place, table_name, row_count, is_linked) AS (
    SELECT 1, 'annotations', count(*), true FROM selected
    UNION ALL SELECT 2, 'categories', count(*), (SELECT count(category_id) > 0 FROM selected) FROM its_categories
    UNION ALL SELECT 3, 'assets', count(*), (SELECT count(asset_id) > 0 FROM selected) FROM its_assets
    UNION ALL SELECT 4, 'sensors', count(*), (SELECT count(sensor_id) > 0 FROM its_assets) FROM its_sensors
    UNION ALL SELECT 5, 'dataset_info', count(*), (SELECT count(data_name) > 0 FROM its_assets) FROM its_datasets
    UNION ALL SELECT 6, 'licenses', count(*), (SELECT count(license_id) > 0 FROM its_datasets) FROM its_licenses
)
SELECT table_name, row_number() OVER (ORDER BY place)::INT AS position, row_count
FROM members
WHERE is_linked
