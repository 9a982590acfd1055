-- Edits before the cutoff that are not among the five latest of their branch and asset.
SELECT *
FROM (SELECT DISTINCT edit_id, branch, asset_id, committed_at FROM branch_edits)
QUALIFY committed_at < TIMESTAMPTZ '2025-06-24 04:00:00+00'
    AND row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) > 5
