-- Where each annotation belongs, computed in one batch.
SELECT DISTINCT annotation_id,
    CASE WHEN assets.asset_id IS NULL THEN 'quarantine' ELSE 'table' END AS destination,
    annotations.asset_id, data_name
FROM annotations LEFT JOIN assets ON assets.asset_id = annotations.asset_id
