-- Each annotation's labels under the oldest id of their name.
WITH mapping AS (
    SELECT map_from_entries(list((category_id, oldest))) AS oldest_of
    FROM (
        SELECT category_id, min(category_id) OVER (PARTITION BY lower(trim(name, ' '))) AS oldest
        FROM categories
        WHERE trim(name, ' ') <> ''
    )
), mapped AS (
    SELECT annotation_id, category_id AS old_id, category_ids AS old_ids,
        coalesce(oldest_of[category_id], category_id) AS new_id,
        [coalesce(oldest_of[id], id) FOR id IN category_ids] AS new_ids
    FROM annotations, mapping
)
SELECT DISTINCT annotation_id, new_id AS category_id, new_ids AS category_ids,
    new_id IS DISTINCT FROM old_id OR new_ids IS DISTINCT FROM old_ids AS changed
FROM mapped
