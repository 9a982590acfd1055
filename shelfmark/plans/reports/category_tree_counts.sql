-- Climbs from each category to every name above it.
WITH RECURSIVE under (category_id, name) AS (
    SELECT category_id, unnest([name, supercategory]) FROM categories
    UNION
    SELECT under.category_id, supercategory FROM under JOIN categories USING (name)
)
SELECT name,
    count(DISTINCT category_id) AS category_count,
    count(DISTINCT annotation_id) AS annotation_count,
    count(DISTINCT asset_id) AS asset_count
FROM under LEFT JOIN annotations USING (category_id)
WHERE name IS NOT NULL
GROUP BY name
