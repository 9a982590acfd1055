-- What each branch holds in the two version logs.
SELECT branch,
    count(DISTINCT table_name) AS table_count,
    count(snapshot_id) AS snapshot_count,
    count(DISTINCT edit_id) AS edit_count,
    count(DISTINCT asset_id) AS edited_assets,
    max(committed_at) AS last_commit
FROM (FROM table_snapshots UNION ALL BY NAME FROM branch_edits)
GROUP BY branch
