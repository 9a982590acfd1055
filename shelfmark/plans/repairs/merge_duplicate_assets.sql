-- Each annotation's asset, and the first asset with the same address.
WITH survivors AS (
    SELECT DISTINCT asset_id, min(asset_id) OVER (PARTITION BY uri) AS survivor
    FROM assets
    WHERE regexp_full_match(uri, '(?s)s3a://[^/]+/.+')
)
SELECT DISTINCT annotation_id, asset_id AS old_asset_id, coalesce(survivor, asset_id) AS asset_id
FROM annotations LEFT JOIN survivors USING (asset_id)
