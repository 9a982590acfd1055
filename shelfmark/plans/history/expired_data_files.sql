-- The files that no retained snapshot lists.
WITH retained AS (
    FROM table_snapshots
    QUALIFY NOT committed_at < TIMESTAMPTZ '2025-06-24 04:00:00+00'
        OR row_number() OVER (PARTITION BY branch, table_name ORDER BY committed_at DESC, snapshot_id DESC) <= 5
)
SELECT data_file, count(DISTINCT snapshot_id) AS snapshot_count, max(committed_at) AS last_used
FROM (SELECT snapshot_id, committed_at, unnest(data_files) AS data_file FROM table_snapshots)
ANTI JOIN (SELECT unnest(data_files) AS data_file FROM retained) USING (data_file)
WHERE data_file IS NOT NULL
GROUP BY data_file
