-- The split sizes, computed in one batch.
SELECT data_name, split_name,
    count(DISTINCT annotation_id) AS annotation_count,
    count(DISTINCT asset_id) AS asset_count,
    count(DISTINCT annotation_id) FILTER (category_id IS NULL AND coalesce(list_count(category_ids), 0) = 0)
        AS unlabelled_count
FROM annotations JOIN assets USING (asset_id)
GROUP BY data_name, split_name
