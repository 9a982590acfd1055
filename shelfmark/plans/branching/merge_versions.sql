-- The three-way merge of main's and review's whole versions.
WITH branches (branch) AS (
    VALUES ('main'), ('review')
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
), decided AS (
    SELECT asset_id,
        CASE
            WHEN ours IS NOT DISTINCT FROM theirs THEN 'same'
            WHEN ours IS NOT DISTINCT FROM old THEN 'theirs'
            WHEN theirs IS NOT DISTINCT FROM old THEN 'ours'
            ELSE 'conflict'
        END AS side,
        CASE WHEN side = 'theirs' THEN theirs WHEN side <> 'conflict' THEN ours END AS merged
    FROM compared
)
SELECT asset_id, side,
    CASE WHEN side <> 'conflict' THEN merged IS NOT NULL END AS is_present,
    merged.* EXCLUDE (asset_id)
FROM decided
