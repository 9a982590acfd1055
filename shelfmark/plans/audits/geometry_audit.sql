-- Every problem of every shape.
WITH shapes AS (
    SELECT annotation_id, unnest(geometry), width, height FROM annotations LEFT JOIN assets USING (asset_id)
), boxes AS (
    SELECT annotation_id, bbox2d AS box,
        (isfinite(bbox2d.x) AND isfinite(bbox2d.y) AND isfinite(bbox2d.width) AND isfinite(bbox2d.height)
            AND bbox2d.width > 0 AND bbox2d.height > 0) IS TRUE AS is_good,
        CASE
            WHEN bbox2d.coord_sys = 'relative' THEN [1, 1]
            WHEN bbox2d.coord_sys = 'pixel' AND width > 0 AND height > 0 THEN [width, height]
        END AS frame
    FROM shapes
    WHERE bbox2d IS NOT NULL
)
SELECT annotation_id, 'bad_box' AS problem FROM boxes WHERE NOT is_good
UNION SELECT annotation_id, 'box_outside' FROM boxes
    WHERE is_good AND frame IS NOT NULL
        AND (box.x < 0 OR box.y < 0 OR box.x + box.width > frame[1] + 1e-6 OR box.y + box.height > frame[2] + 1e-6)
UNION SELECT annotation_id, 'bad_cuboid' FROM shapes
    WHERE bbox3d IS NOT NULL AND (len(bbox3d.center) = 3 AND len(bbox3d.size) = 3) IS NOT TRUE
UNION SELECT annotation_id, 'short_polygon' FROM shapes
    WHERE polygon IS NOT NULL AND coalesce(len(polygon.points), 0) < 3
UNION SELECT annotation_id, 'bad_joints' FROM shapes
    WHERE keypoints IS NOT NULL
        AND coalesce(len(keypoints.points), 0) IS DISTINCT FROM 3 * keypoints.num_joints::BIGINT
UNION SELECT annotation_id, 'mask_size' FROM shapes WHERE file_ref.width <> width OR file_ref.height <> height
