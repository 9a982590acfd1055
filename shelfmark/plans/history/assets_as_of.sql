-- Main's version of assets at the start of 16 June 2025.
WITH latest AS (
    FROM branch_edits
    WHERE branch = 'main' AND committed_at <= TIMESTAMPTZ '2025-06-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY committed_at DESC, edit_id DESC) = 1
)
SELECT DISTINCT * FROM assets ANTI JOIN latest USING (asset_id)
UNION ALL
SELECT * EXCLUDE (edit_id, branch, committed_at, is_delete) FROM latest WHERE NOT is_delete
