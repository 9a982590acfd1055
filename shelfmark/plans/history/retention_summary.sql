-- What retention on main alone takes from each table.
WITH marked AS (
    SELECT *, branch = 'main' AND committed_at < TIMESTAMPTZ '2025-06-24 04:00:00+00'
        AND row_number() OVER (PARTITION BY branch, table_name ORDER BY committed_at DESC, snapshot_id DESC) > 5
        AS expired
    FROM table_snapshots
), uses AS (
    SELECT table_name, expired, unnest(data_files) AS data_file FROM marked
), freed AS (
    SELECT min(table_name) AS table_name
    FROM uses ANTI JOIN (SELECT data_file FROM uses WHERE NOT expired) USING (data_file)
    WHERE data_file IS NOT NULL
    GROUP BY data_file
)
SELECT table_name,
    count(*) FILTER (expired) AS snapshots_expired,
    count(*) FILTER (NOT expired) AS snapshots_retained,
    min(committed_at) FILTER (NOT expired) AS oldest_retained,
    (SELECT count(*) FROM freed WHERE freed.table_name = marked.table_name) AS files_freed
FROM marked
WHERE branch = 'main'
GROUP BY table_name
