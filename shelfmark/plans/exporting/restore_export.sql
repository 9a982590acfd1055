-- The exported assets, unchanged.
SELECT *
FROM assets
WHERE asset_id IN (SELECT asset_id FROM annotations WHERE annotation_type = 'bbox2d')
