-- Every annotation row with its place in the order of asset and id.
SELECT 3000000000 + row_number() OVER (ORDER BY asset_id NULLS FIRST, annotation_id) AS row_id,
    annotation_id, asset_id
FROM annotations
