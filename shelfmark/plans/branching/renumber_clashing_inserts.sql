-- Review's inserts that clash with main's, numbered after every id in use.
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
)
SELECT theirs.asset_id AS old_asset_id,
    (SELECT max(asset_id) FROM (SELECT asset_id FROM assets UNION ALL SELECT asset_id FROM branch_edits))
        + row_number() OVER (ORDER BY theirs.asset_id) AS asset_id,
    theirs.state.data_name, theirs.state.uri
FROM versions AS theirs
JOIN versions AS ours ON ours.asset_id = theirs.asset_id
WHERE theirs.branch = 'review' AND ours.branch = 'main'
    AND theirs.asset_id NOT IN (SELECT asset_id FROM assets)
    AND len(list_distinct([ours.state, theirs.state])) = 2
