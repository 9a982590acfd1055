-- The first thing that is wrong with each annotation.
WITH described AS (
    SELECT annotation_id, annotation_type, asset_id,
        [id FOR id IN list_append(coalesce(category_ids, []), category_id) IF id IS NOT NULL] AS labels,
        [owner FOR owner IN [
            CASE WHEN geometry.bbox2d IS NOT NULL THEN 'bbox2d' END,
            CASE WHEN geometry.file_ref IS NOT NULL THEN 'seg_mask' END,
            CASE WHEN geometry.bbox3d IS NOT NULL THEN 'bbox3d' END,
            CASE WHEN geometry.polygon IS NOT NULL THEN 'seg_poly' END,
            CASE WHEN geometry.keypoints IS NOT NULL THEN 'keypoints' END
        ] IF owner IS NOT NULL] AS owners
    FROM annotations
), mislabelled AS (
    SELECT annotation_id
    FROM (SELECT annotation_id, unnest(labels) AS category_id FROM described)
    ANTI JOIN categories USING (category_id)
)
SELECT DISTINCT annotation_id,
    CASE
        WHEN coalesce(annotation_type, '')
            NOT IN ('bbox2d', 'bbox3d', 'seg_poly', 'seg_mask', 'keypoints', 'multi_label') THEN 'unknown_type'
        WHEN asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown_asset'
        WHEN len(labels) = 0 THEN 'no_category'
        WHEN annotation_id IN (SELECT annotation_id FROM mislabelled) THEN 'unknown_category'
        WHEN annotation_type <> 'multi_label' AND NOT list_contains(owners, annotation_type)
            THEN 'missing_geometry'
        WHEN len(owners) > (annotation_type <> 'multi_label')::INT THEN 'extra_geometry'
        ELSE 'ok'
    END AS verdict
FROM described
