-- Main's version of assets.
WITH branches (branch) AS (
    VALUES ('main')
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
SELECT unnest(state) FROM versions
