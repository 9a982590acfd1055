-- Addresses that are referenced without a file, stored without a reference, or referenced and empty.
WITH mentions AS (
    SELECT uri, count(*) AS reference_count
    FROM (
        SELECT uri, 'asset', asset_id::VARCHAR FROM assets
        UNION SELECT geometry.file_ref.uri, 'annotation', annotation_id FROM annotations
    )
    WHERE uri IS NOT NULL
    GROUP BY uri
), files AS (
    SELECT 's3a://' || bucket || '/' || object_name AS uri, size_bytes
    FROM stored_objects
    WHERE NOT ends_with(object_name, '/')
)
SELECT uri,
    CASE WHEN size_bytes IS NULL THEN 'missing' WHEN reference_count IS NULL THEN 'orphan' ELSE 'empty' END
        AS finding,
    coalesce(reference_count, 0) AS reference_count,
    size_bytes
FROM mentions FULL JOIN files USING (uri)
WHERE size_bytes IS NULL OR mentions.reference_count IS NULL OR size_bytes = 0
