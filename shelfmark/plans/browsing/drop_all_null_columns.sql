-- The leaves that each annotation type fills. `filled` maps each leaf to its number of values.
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
), profiles AS (
    SELECT kind, to_json(struct_pack(*COLUMNS(* EXCLUDE (kind)))) AS filled
    FROM (SELECT flat_annotations.annotation_type AS kind, count(COLUMNS(*)) FROM flat_annotations GROUP BY 1)
), kept AS (
    SELECT kind, [leaf FOR leaf IN json_keys(filled) IF (filled ->> ('/' || leaf)) <> '0'] AS leaves
    FROM profiles
)
SELECT kind AS annotation_type, unnest(leaves) AS column_path, generate_subscripts(leaves, 1)::INT AS position
FROM kept
