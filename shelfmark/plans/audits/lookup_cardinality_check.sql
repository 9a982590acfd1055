-- The keys with several lookup rows and a target row.
WITH keys (target_table, key_value, is_lookup) AS (
    SELECT 'annotations', asset_id::VARCHAR, false FROM annotations
    UNION ALL SELECT 'annotations', asset_id::VARCHAR, true FROM assets
    UNION ALL SELECT 'assets', data_name, false FROM assets
    UNION ALL SELECT 'assets', data_name, true FROM dataset_info
    UNION ALL SELECT 'import_user', username, false FROM import_user
    UNION ALL SELECT 'import_user', username, true FROM annotate_user
)
SELECT target_table, key_value,
    count(*) FILTER (is_lookup) AS lookup_rows, count(*) FILTER (NOT is_lookup) AS target_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY target_table, key_value
HAVING lookup_rows > 1 AND target_rows > 0
