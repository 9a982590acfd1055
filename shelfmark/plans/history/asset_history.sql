-- Each state of an asset on main, valid until the next one.
WITH states AS (
    SELECT DISTINCT asset_id, NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS edit_id, false AS is_delete,
        data_name, uri, location
    FROM assets
    UNION ALL
    SELECT asset_id, committed_at, edit_id, is_delete, data_name, uri, location
    FROM branch_edits
    WHERE branch = 'main'
    QUALIFY row_number() OVER (PARTITION BY asset_id, committed_at ORDER BY edit_id DESC) = 1
)
SELECT asset_id, valid_from,
    lead(valid_from) OVER (PARTITION BY asset_id ORDER BY valid_from NULLS FIRST) AS valid_to,
    edit_id, data_name, uri, location
FROM states
QUALIFY NOT is_delete
