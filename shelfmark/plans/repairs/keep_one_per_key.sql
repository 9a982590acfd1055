-- The first registered asset of each uri.
SELECT *
FROM assets
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY asset_id) = 1
