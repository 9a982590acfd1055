-- The winning edit per branch and asset, computed in one batch.
SELECT branch, asset_id, edit_id, committed_at, is_delete, data_name, uri, location
FROM branch_edits
QUALIFY row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) = 1
