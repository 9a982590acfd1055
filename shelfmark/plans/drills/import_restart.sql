-- What one unbroken import adds to each dataset.
WITH uploads AS (
    SELECT 's3a://inbox/' || object_name AS uri, string_split(object_name, '/') AS parts
    FROM stored_objects
    WHERE bucket = 'inbox' AND regexp_full_match(object_name, '(?is).*/.*\.(jpg|png|mp4|pcd)')
), new_assets AS (
    SELECT uri, parts[1] AS data_name, parts[-1] AS filename FROM uploads ANTI JOIN assets USING (uri)
)
SELECT data_name, count(*) AS assets_added, count(*) AS distinct_ids, 1::BIGINT AS log_rows_added
FROM new_assets
GROUP BY data_name
