-- Each dataset's first import and latest activity.
WITH first_imports AS (
    SELECT dataset_name, username, import_time
    FROM import_user
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY import_time NULLS LAST, username NULLS LAST) = 1
), activity (dataset_name, moment) AS (
    SELECT dataset_name, import_time FROM import_user
    UNION ALL SELECT dataset_name, last_updated_time FROM import_user
    UNION ALL SELECT data_name, committed_at FROM branch_edits WHERE branch = 'main' AND NOT is_delete
)
SELECT dataset_name, username, import_time, max(moment) AS last_updated_time
FROM activity LEFT JOIN first_imports USING (dataset_name)
WHERE dataset_name IS NOT NULL
GROUP BY ALL
