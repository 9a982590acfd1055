-- Annotations and assets per dataset, split and label.
WITH labels AS (
    SELECT annotation_id, asset_id, split_name, category_id FROM annotations
    UNION SELECT annotation_id, asset_id, split_name, unnest(category_ids) FROM annotations
)
SELECT data_name, split_name, category_id, name AS category_name, supercategory,
    count(DISTINCT annotation_id) AS annotation_count,
    count(DISTINCT asset_id) AS asset_count
FROM labels JOIN assets USING (asset_id) JOIN categories USING (category_id)
GROUP BY ALL
