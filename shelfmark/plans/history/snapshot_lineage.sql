-- Walks down from the roots; snapshots on or below a cycle are never reached.
WITH RECURSIVE traced AS (
    SELECT snapshot_id, snapshot_id AS root_id, 0::BIGINT AS depth, parent_id IS NULL AS is_complete
    FROM table_snapshots
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT snapshot_id FROM table_snapshots)
    UNION ALL
    SELECT child.snapshot_id, root_id, depth + 1, is_complete
    FROM traced JOIN table_snapshots AS child ON child.parent_id = traced.snapshot_id
)
SELECT snapshot_id, root_id, depth, is_complete
FROM table_snapshots LEFT JOIN traced USING (snapshot_id)
