-- The latest snapshot of each table on each branch.
SELECT branch,
    regexp_replace(table_name, '\.?[^.]*$', '') AS namespace,
    table_name,
    count(*) OVER (PARTITION BY branch, table_name) AS snapshot_count,
    committed_at AS last_commit,
    snapshot_id AS current_snapshot_id,
    len(list_distinct(data_files))::INTEGER AS file_count
FROM table_snapshots
QUALIFY row_number() OVER (PARTITION BY branch, table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1
