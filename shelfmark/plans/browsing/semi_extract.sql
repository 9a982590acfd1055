-- The assets with a training annotation.
SELECT *
FROM assets
WHERE asset_id IN (SELECT asset_id FROM annotations WHERE split_name = 'train')
