-- What depends on each sensor.
SELECT sensor_id, type,
    count(DISTINCT asset_id) AS asset_count,
    count(DISTINCT data_name) AS dataset_count,
    count(DISTINCT annotation_id) AS annotation_count,
    max(timestamp) AS last_capture
FROM sensors
LEFT JOIN (SELECT asset_id, data_name, timestamp, unnest(sensor_id) AS sensor_id FROM assets) USING (sensor_id)
LEFT JOIN annotations USING (asset_id)
GROUP BY sensor_id, type
