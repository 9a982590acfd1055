-- Annotations with the split that all lists declare for their asset.
WITH declared AS (
    SELECT DISTINCT unnest(asset_ids) AS asset_id,
        CASE split_name WHEN 'valid' THEN 'val' ELSE split_name END AS declared_name
    FROM splits
), lookup AS (
    SELECT *, true AS is_matched FROM declared QUALIFY count(*) OVER (PARTITION BY asset_id) = 1
)
SELECT annotation_id, asset_id, CASE WHEN is_matched THEN declared_name ELSE split_name END AS split_name
FROM annotations LEFT JOIN lookup USING (asset_id)
