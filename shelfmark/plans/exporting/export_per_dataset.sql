-- Rows and filled leaves of each table in each public dataset's export. The first count is the dataset's own.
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
), public_names AS (
    SELECT data_name FROM dataset_info
    QUALIFY dataset_id = max(dataset_id) OVER (PARTITION BY data_name) AND is_public
), selected AS (
    SELECT dataset, flat_annotations.*
    FROM flat_annotations
    JOIN (SELECT DISTINCT asset_id, data_name AS dataset FROM assets JOIN public_names USING (data_name))
        USING (asset_id)
), its_categories AS (
    SELECT dataset, categories.*
    FROM categories JOIN (SELECT DISTINCT dataset, category_id FROM selected) USING (category_id)
), its_assets AS (
    SELECT dataset, assets.*
    FROM assets JOIN (SELECT DISTINCT dataset, asset_id FROM selected) USING (asset_id)
), its_sensors AS (
    SELECT dataset, sensors.*
    FROM sensors JOIN (SELECT DISTINCT dataset, unnest(sensor_id) AS sensor_id FROM its_assets) USING (sensor_id)
), its_datasets AS (
    SELECT dataset, dataset_info.*
    FROM dataset_info JOIN (SELECT DISTINCT dataset, data_name FROM its_assets) USING (data_name)
), its_licenses AS (
    SELECT dataset, licenses.*
    FROM licenses JOIN (SELECT DISTINCT dataset, license_id FROM its_datasets) USING (license_id)
), profiles (data_name, table_name, counts) AS (
    SELECT dataset, 'annotations', list_value(UNPACK(count(COLUMNS(*)))) FROM selected GROUP BY 1
    UNION ALL SELECT dataset, 'categories', list_value(UNPACK(count(COLUMNS(*)))) FROM its_categories GROUP BY 1
    UNION ALL SELECT dataset, 'assets', list_value(UNPACK(count(COLUMNS(*)))) FROM its_assets GROUP BY 1
    UNION ALL SELECT dataset, 'sensors', list_value(UNPACK(count(COLUMNS(*)))) FROM its_sensors GROUP BY 1
    UNION ALL SELECT dataset, 'dataset_info', list_value(UNPACK(count(COLUMNS(*)))) FROM its_datasets GROUP BY 1
    UNION ALL SELECT dataset, 'licenses', list_value(UNPACK(count(COLUMNS(*)))) FROM its_licenses GROUP BY 1
)
SELECT data_name, table_name, counts[1] AS row_count, len([n FOR n IN counts[2:] IF n > 0])::INT AS leaf_count
FROM profiles
