-- Every box, scaled to its frame if it is relative and the frame is known.
WITH boxes AS (
    SELECT annotation_id, geometry.bbox2d AS box,
        (geometry.bbox2d.coord_sys = 'relative' AND width > 0 AND height > 0) IS TRUE AS converted,
        CASE WHEN converted THEN width ELSE 1 END AS across,
        CASE WHEN converted THEN height ELSE 1 END AS down
    FROM annotations LEFT JOIN assets USING (asset_id)
    WHERE geometry.bbox2d IS NOT NULL
)
SELECT DISTINCT annotation_id,
    box.x * across AS x, box.y * down AS y, box.width * across AS width, box.height * down AS height,
    CASE WHEN converted THEN 'pixel' ELSE box.coord_sys END AS coord_sys,
    converted
FROM boxes
