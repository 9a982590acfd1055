-- Rows and filled leaves of each exported table. `filled` maps each leaf to its number of values.
WITH flat_annotations AS (
    SELECT * EXCLUDE (geometry),
        geometry.bbox2d.x AS "geometry.bbox2d.x",
        geometry.bbox2d.y AS "geometry.bbox2d.y",
        geometry.bbox2d.width AS "geometry.bbox2d.width",
        geometry.bbox2d.height AS "geometry.bbox2d.height",
        geometry.bbox2d.coord_sys AS "geometry.bbox2d.coord_sys",
        geometry.file_ref.type AS "geometry.file_ref.type",
        geometry.file_ref.file_name AS "geometry.file_ref.file_name",
        geometry.file_ref.uri AS "geometry.file_ref.uri",
        geometry.file_ref.width AS "geometry.file_ref.width",
        geometry.file_ref.height AS "geometry.file_ref.height",
        geometry.file_ref.palette_format AS "geometry.file_ref.palette_format",
        geometry.bbox3d.center AS "geometry.bbox3d.center",
        geometry.bbox3d.size AS "geometry.bbox3d.size",
        geometry.bbox3d.rotation AS "geometry.bbox3d.rotation",
        geometry.bbox3d.coord_sys AS "geometry.bbox3d.coord_sys",
        geometry.polygon.points AS "geometry.polygon.points",
        geometry.polygon.coord_sys AS "geometry.polygon.coord_sys",
        geometry.keypoints.points AS "geometry.keypoints.points",
        geometry.keypoints.num_joints AS "geometry.keypoints.num_joints",
        geometry.keypoints.coord_sys AS "geometry.keypoints.coord_sys"
    FROM annotations
), selected AS (
    FROM flat_annotations WHERE annotation_type = 'bbox2d'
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
), profiles (table_name, filled, is_linked) AS (
    SELECT 'annotations', to_json(counts), true FROM (SELECT count(COLUMNS(*)) FROM selected) AS counts
    UNION ALL SELECT 'categories', to_json(counts), (SELECT count(category_id) > 0 FROM selected)
        FROM (SELECT count(COLUMNS(*)) FROM its_categories) AS counts
    UNION ALL SELECT 'assets', to_json(counts), (SELECT count(asset_id) > 0 FROM selected)
        FROM (SELECT count(COLUMNS(*)) FROM its_assets) AS counts
    UNION ALL SELECT 'sensors', to_json(counts), (SELECT count(sensor_id) > 0 FROM its_assets)
        FROM (SELECT count(COLUMNS(*)) FROM its_sensors) AS counts
    UNION ALL SELECT 'dataset_info', to_json(counts), (SELECT count(data_name) > 0 FROM its_assets)
        FROM (SELECT count(COLUMNS(*)) FROM its_datasets) AS counts
    UNION ALL SELECT 'licenses', to_json(counts), (SELECT count(license_id) > 0 FROM its_datasets)
        FROM (SELECT count(COLUMNS(*)) FROM its_licenses) AS counts
)
SELECT table_name,
    (filled ->> json_keys(filled)[1])::BIGINT AS row_count,
    coalesce(array_to_string([leaf FOR leaf IN json_keys(filled) IF (filled ->> ('/' || leaf)) <> '0'], ','), '')
        AS kept_columns
FROM profiles
WHERE is_linked
