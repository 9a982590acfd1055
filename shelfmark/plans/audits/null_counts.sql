-- Nulls per leaf. `filled` maps each leaf to its number of values.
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
), profiles (table_name, row_count, filled) AS (
    SELECT 'annotations', (SELECT count(*) FROM annotations), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM flat_annotations) AS counts
    UNION ALL SELECT 'categories', (SELECT count(*) FROM categories), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM categories) AS counts
    UNION ALL SELECT 'assets', (SELECT count(*) FROM assets), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM assets) AS counts
    UNION ALL SELECT 'sensors', (SELECT count(*) FROM sensors), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM sensors) AS counts
    UNION ALL SELECT 'dataset_info', (SELECT count(*) FROM dataset_info), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM dataset_info) AS counts
    UNION ALL SELECT 'licenses', (SELECT count(*) FROM licenses), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM licenses) AS counts
    UNION ALL SELECT 'splits', (SELECT count(*) FROM splits), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM splits) AS counts
    UNION ALL SELECT 'annotate_user', (SELECT count(*) FROM annotate_user), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM annotate_user) AS counts
    UNION ALL SELECT 'import_user', (SELECT count(*) FROM import_user), to_json(counts)
        FROM (SELECT count(COLUMNS(*)) FROM import_user) AS counts
)
SELECT table_name, column_path, row_count, row_count - (filled ->> ('/' || column_path))::BIGINT AS null_count
FROM (SELECT *, unnest(json_keys(filled)) AS column_path FROM profiles)
