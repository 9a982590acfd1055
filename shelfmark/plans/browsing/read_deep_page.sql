-- The middle page of 500 annotations by asset.
SELECT row_number() OVER (ORDER BY asset_id NULLS FIRST, annotation_id) AS position,
    annotation_id, asset_id, annotation_type, split_name, category_id
FROM annotations
QUALIFY (position - 1) // 500 = count(*) OVER () // 1000
