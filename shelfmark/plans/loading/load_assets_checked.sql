-- The first thing that is wrong with each asset.
WITH unknown_sensors AS (
    SELECT asset_id
    FROM (SELECT asset_id, unnest(sensor_id) AS sensor_id FROM assets)
    ANTI JOIN sensors USING (sensor_id)
    WHERE sensor_id IS NOT NULL
)
SELECT DISTINCT asset_id,
    CASE
        WHEN (data_name <> '' AND filename <> '' AND uri <> '') IS NOT TRUE THEN 'missing_field'
        WHEN NOT regexp_full_match(uri, '(?s)s3a://[^/]+/.+') THEN 'bad_uri'
        WHEN (data_name IN (SELECT data_name FROM dataset_info)) IS NOT TRUE THEN 'unknown_dataset'
        WHEN coalesce(source_type, '') NOT IN ('image', 'video', 'point_cloud') THEN 'unknown_type'
        WHEN (CASE source_type
            WHEN 'point_cloud' THEN point_count > 0
            WHEN 'image' THEN width > 0 AND height > 0 AND depth > 0
            ELSE width > 0 AND height > 0 AND depth > 0
                AND duration > 0 AND NOT isnan(duration) AND frame_rate > 0 AND NOT isnan(frame_rate)
        END) IS NOT TRUE THEN 'bad_measure'
        WHEN asset_id IN (SELECT asset_id FROM unknown_sensors) THEN 'unknown_sensor'
        ELSE 'ok'
    END AS verdict
FROM assets
