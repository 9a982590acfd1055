-- The annotated assets of each dataset and split.
WITH members AS (
    SELECT DISTINCT dataset_id, CASE split_name WHEN 'val' THEN 'valid' ELSE split_name END AS split_name, asset_id
    FROM annotations
    JOIN assets USING (asset_id)
    JOIN (SELECT data_name, max(dataset_id) AS dataset_id FROM dataset_info GROUP BY data_name) USING (data_name)
    WHERE annotations.split_name IN ('train', 'test', 'val', 'valid')
)
SELECT dataset_id, split_name, list(asset_id ORDER BY asset_id) AS asset_ids, count(*)::INT AS count
FROM members
GROUP BY dataset_id, split_name
