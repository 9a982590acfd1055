-- The buckets that hold each asset's object name.
WITH holders AS (
    SELECT object_name, list('s3a://' || bucket || '/' || object_name) AS addresses
    FROM stored_objects
    GROUP BY object_name
)
SELECT DISTINCT asset_id,
    CASE
        WHEN regexp_full_match(uri, '(?s)s3a://[^/]+/.+') IS NOT TRUE THEN 'bad_uri'
        WHEN addresses IS NULL THEN 'lost'
        WHEN list_contains(addresses, uri) THEN 'ok'
        WHEN len(addresses) = 1 THEN 'relinked'
        ELSE 'ambiguous'
    END AS status,
    CASE WHEN status = 'relinked' THEN addresses[1] ELSE uri END AS uri
FROM assets LEFT JOIN holders ON object_name = regexp_replace(uri, '^s3a://[^/]+/', '')
