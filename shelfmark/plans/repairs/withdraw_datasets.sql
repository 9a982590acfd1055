-- The rows of each table that do and do not belong to a draft dataset.
WITH withdrawn AS (
    SELECT data_name FROM dataset_info
    QUALIFY dataset_id = max(dataset_id) OVER (PARTITION BY data_name) AND status = 'draft'
), marked (table_name, is_withdrawn) AS (
    SELECT 'dataset_info', data_name IN (FROM withdrawn) FROM dataset_info
    UNION ALL SELECT 'assets', data_name IN (FROM withdrawn) FROM assets
    UNION ALL SELECT 'annotations', asset_id IN (SELECT asset_id FROM assets JOIN withdrawn USING (data_name))
        FROM annotations
    UNION ALL SELECT 'splits', dataset_id IN (SELECT dataset_id FROM dataset_info JOIN withdrawn USING (data_name))
        FROM splits
    UNION ALL SELECT 'import_user', dataset_name IN (FROM withdrawn) FROM import_user
)
SELECT name AS table_name,
    count(*) FILTER (is_withdrawn) AS rows_deleted,
    count(marked.table_name) FILTER (is_withdrawn IS NOT TRUE) AS rows_left
FROM unnest(['dataset_info', 'assets', 'annotations', 'splits', 'import_user']) AS names (name)
LEFT JOIN marked ON marked.table_name = name
GROUP BY name
