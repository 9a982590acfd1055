-- Main's snapshots; expired ones are before the cutoff and not among their table's five latest.
SELECT snapshot_id, table_name, committed_at,
    committed_at < TIMESTAMPTZ '2025-06-24 04:00:00+00'
        AND row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) > 5
        AS expired
FROM table_snapshots
WHERE branch = 'main'
