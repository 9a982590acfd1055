-- The unregistered uploads, numbered in the order of their address.
WITH uploads AS (
    SELECT 's3a://inbox/' || object_name AS uri, string_split(object_name, '/') AS parts
    FROM stored_objects
    WHERE bucket = 'inbox' AND regexp_full_match(object_name, '(?is).*/.*\.(jpg|png|mp4|pcd)')
), new_assets AS (
    SELECT uri, parts[1] AS data_name, parts[-1] AS filename FROM uploads ANTI JOIN assets USING (uri)
)
SELECT uri,
    (SELECT coalesce(max(asset_id), -1) FROM assets) + row_number() OVER (ORDER BY uri) AS asset_id,
    data_name, filename,
    CASE lower(right(uri, 3)) WHEN 'mp4' THEN 'video' WHEN 'pcd' THEN 'point_cloud' ELSE 'image' END
        AS source_type
FROM new_assets
