-- The 100 assets that follow the last row seen.
SELECT row_number() OVER (ORDER BY timestamp, asset_id)::INT AS position, *
FROM (SELECT DISTINCT asset_id, timestamp, data_name, uri FROM assets)
WHERE timestamp > TIMESTAMPTZ '2024-06-01 00:00:00+00'
    OR (timestamp = TIMESTAMPTZ '2024-06-01 00:00:00+00' AND asset_id > 0)
QUALIFY position <= 100
