-- The third page of 50 assets by filename.
SELECT row_number() OVER (ORDER BY filename NULLS FIRST, asset_id) AS position, *
FROM assets
QUALIFY position BETWEEN 101 AND 150
