-- The rows that main's net changes put or delete.
WITH branches (branch) AS (
    VALUES ('main')
), base AS (
    SELECT DISTINCT asset_id, assets AS state FROM assets
), latest AS (
    SELECT branch, asset_id, is_delete,
        struct_pack(*COLUMNS(* EXCLUDE (edit_id, branch, committed_at, is_delete))) AS state
    FROM branch_edits
    QUALIFY row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) = 1
), versions AS (
    SELECT branch, asset_id, state FROM (FROM branches, base) ANTI JOIN latest USING (branch, asset_id)
    UNION ALL SELECT branch, asset_id, state FROM latest SEMI JOIN branches USING (branch) WHERE NOT is_delete
), its_assets AS (
    SELECT unnest(state) FROM (SELECT state FROM versions EXCEPT SELECT state FROM base)
), its_annotations AS (
    FROM annotations WHERE asset_id IN (SELECT asset_id FROM its_assets)
), its_categories AS (
    FROM categories WHERE category_id IN (SELECT category_id FROM its_annotations)
), its_sensors AS (
    FROM sensors WHERE sensor_id IN (SELECT unnest(sensor_id) FROM its_assets)
), its_datasets AS (
    FROM dataset_info WHERE data_name IN (SELECT data_name FROM its_assets)
), its_licenses AS (
    FROM licenses WHERE license_id IN (SELECT license_id FROM its_datasets)
)
SELECT 'assets' AS table_name, asset_id::VARCHAR AS row_key, 'put' AS action FROM its_assets
UNION SELECT 'assets', asset_id::VARCHAR, 'delete' FROM base ANTI JOIN versions USING (asset_id)
UNION SELECT 'annotations', annotation_id, 'put' FROM its_annotations
UNION SELECT 'categories', category_id::VARCHAR, 'put' FROM its_categories
UNION SELECT 'sensors', sensor_id::VARCHAR, 'put' FROM its_sensors
UNION SELECT 'dataset_info', dataset_id::VARCHAR, 'put' FROM its_datasets
UNION SELECT 'licenses', license_id::VARCHAR, 'put' FROM its_licenses
