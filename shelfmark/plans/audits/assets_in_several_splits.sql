-- The assets with more than one split, and what each source says.
WITH placed AS (
    SELECT DISTINCT asset_id, CASE split_name WHEN 'val' THEN 'valid' ELSE split_name END AS split, is_declared
    FROM (
        SELECT asset_id, split_name, false AS is_declared FROM annotations
        UNION ALL SELECT unnest(asset_ids), split_name, true FROM splits
    )
    WHERE asset_id IS NOT NULL AND split_name IN ('train', 'test', 'val', 'valid')
)
SELECT asset_id,
    coalesce(string_agg(split, ',' ORDER BY split) FILTER (NOT is_declared), '') AS annotated_splits,
    coalesce(string_agg(split, ',' ORDER BY split) FILTER (is_declared), '') AS declared_splits
FROM placed
GROUP BY asset_id
HAVING count(DISTINCT split) > 1
