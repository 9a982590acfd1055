-- The files that each snapshot reads and its parent doesn't, and the other way round.
WITH compared AS (
    SELECT own.snapshot_id, own.branch, own.table_name, own.operation,
        list_distinct(own.data_files) AS files,
        CASE WHEN own.parent_id IS NULL THEN [] ELSE list_distinct(parent.data_files) END AS earlier
    FROM table_snapshots AS own LEFT JOIN table_snapshots AS parent ON parent.snapshot_id = own.parent_id
)
SELECT snapshot_id, branch, table_name, operation,
    len(files)::INTEGER AS file_count,
    CASE WHEN earlier IS NOT NULL THEN len(files) - len(list_intersect(files, earlier)) END::INTEGER AS files_added,
    (len(earlier) - len(list_intersect(files, earlier)))::INTEGER AS files_removed
FROM compared
