-- The space between each asset id and the one before it.
WITH gaps AS (
    SELECT lag(asset_id, 1, -1) OVER (ORDER BY asset_id) + 1 AS first_id, asset_id - 1 AS last_id
    FROM (SELECT DISTINCT asset_id FROM assets WHERE asset_id >= 0)
    QUALIFY first_id <= last_id
)
SELECT first_id, last_id, last_id - first_id + 1 AS missing_ids, count(DISTINCT annotation_id) AS annotation_count
FROM gaps LEFT JOIN annotations ON asset_id BETWEEN first_id AND last_id
GROUP BY first_id, last_id
