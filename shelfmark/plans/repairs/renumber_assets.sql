-- Each asset's rank, and the references to its old id.
WITH entries AS (
    SELECT unnest(asset_ids) AS asset_id FROM splits
)
SELECT old_asset_id,
    row_number() OVER (ORDER BY old_asset_id) - 1 AS asset_id,
    (SELECT count(*) FROM annotations WHERE annotations.asset_id = old_asset_id) AS annotation_rows,
    (SELECT count(*) FROM entries WHERE entries.asset_id = old_asset_id) AS split_entries
FROM (SELECT DISTINCT asset_id AS old_asset_id FROM assets)
