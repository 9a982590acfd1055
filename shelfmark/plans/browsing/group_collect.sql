-- The ascending category ids on each asset.
SELECT asset_id,
    coalesce(list(category_id ORDER BY category_id) FILTER (category_id IS NOT NULL), []) AS category_id,
    count(category_id) AS count
FROM annotations
GROUP BY asset_id
