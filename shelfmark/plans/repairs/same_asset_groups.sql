-- Every asset that each asset reaches through all pairwise links.
WITH RECURSIVE described AS (
    SELECT DISTINCT asset_id, data_name, filename, timestamp, nullif(hex(content), '') AS content,
        CASE WHEN regexp_full_match(uri, '(?s)s3a://[^/]+/.+') THEN uri END AS address
    FROM assets LEFT JOIN stored_objects ON uri = 's3a://' || bucket || '/' || object_name
), links AS (
    SELECT a.asset_id, b.asset_id AS other FROM described AS a JOIN described AS b USING (address)
    UNION SELECT a.asset_id, b.asset_id FROM described AS a JOIN described AS b USING (content)
    UNION SELECT a.asset_id, b.asset_id
        FROM described AS a JOIN described AS b USING (data_name, filename, timestamp)
), reached AS (
    SELECT asset_id, asset_id AS other FROM described
    UNION
    SELECT reached.asset_id, links.other FROM reached JOIN links ON links.asset_id = reached.other
)
SELECT asset_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY asset_id
