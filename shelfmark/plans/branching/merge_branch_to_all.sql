-- The outcome of merging main's whole version into each other branch's.
WITH branches (branch) AS (
    SELECT branch FROM branch_edits UNION SELECT 'main'
), base AS (
    SELECT DISTINCT asset_id, assets AS state FROM assets
), latest AS (
    SELECT branch, asset_id, is_delete,
        struct_pack(*COLUMNS(* EXCLUDE (edit_id, branch, committed_at, is_delete))) AS state
    FROM branch_edits
    QUALIFY row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) = 1
), versions AS (
    SELECT branch, asset_id, state FROM (FROM branches, base) ANTI JOIN latest USING (branch, asset_id)
    UNION ALL SELECT branch, asset_id, state FROM latest SEMI JOIN branches USING (branch) WHERE NOT is_delete
), compared AS (
    SELECT ids.branch, ids.asset_id, base.state AS old, ours.state AS ours, theirs.state AS theirs
    FROM (FROM branches, (SELECT asset_id FROM base UNION SELECT asset_id FROM versions)) AS ids
    LEFT JOIN base ON base.asset_id = ids.asset_id
    LEFT JOIN versions AS ours ON ours.asset_id = ids.asset_id AND ours.branch = 'main'
    LEFT JOIN versions AS theirs ON theirs.asset_id = ids.asset_id AND theirs.branch = ids.branch
    WHERE ids.branch <> 'main'
), judged AS (
    SELECT *,
        ours IS DISTINCT FROM old AND theirs IS DISTINCT FROM old AND ours IS DISTINCT FROM theirs AS is_conflict,
        theirs IS NOT DISTINCT FROM old AND ours IS DISTINCT FROM old
            AND NOT bool_or(is_conflict) OVER (PARTITION BY branch) AS is_taken
    FROM compared
)
SELECT branch AS target_branch,
    CASE WHEN bool_or(is_conflict) THEN 'skipped' ELSE 'merged' END AS outcome,
    count(*) FILTER (is_conflict) AS conflicts,
    count(*) FILTER (is_taken) AS changes_taken,
    count(CASE WHEN is_taken THEN ours ELSE theirs END) AS row_count
FROM judged
GROUP BY branch
