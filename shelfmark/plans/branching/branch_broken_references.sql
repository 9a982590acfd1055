-- What still refers to the assets whose latest edit on a branch is a delete.
WITH deleted AS (
    SELECT branch, asset_id
    FROM branch_edits SEMI JOIN assets USING (asset_id)
    QUALIFY row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) = 1 AND is_delete
), counted AS (
    SELECT branch, asset_id,
        (SELECT count(DISTINCT annotation_id) FROM annotations WHERE asset_id = deleted.asset_id) AS annotation_count,
        (SELECT count(*) FROM splits WHERE list_contains(asset_ids, deleted.asset_id)) AS list_count
    FROM deleted
)
SELECT * FROM counted WHERE annotation_count + list_count > 0
