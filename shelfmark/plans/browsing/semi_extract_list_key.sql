-- The assets that a declared test split names.
SELECT asset_id, data_name, filename, uri
FROM assets
WHERE asset_id IN (SELECT unnest(asset_ids) FROM splits WHERE split_name = 'test')
