-- The lowest id of each shape.
SELECT min(annotation_id) AS annotation_id, asset_id,
    first(split_name ORDER BY annotation_id) AS split_name,
    count(DISTINCT annotation_id) AS id_count,
    count(*) AS row_count
FROM annotations
GROUP BY asset_id, annotation_type, category_id, category_ids, geometry
