-- The lists and the distinct members of each declared split.
WITH lists AS (
    SELECT dataset_id, split_name, count(*) AS list_count,
        count(*) FILTER (count IS DISTINCT FROM coalesce(len(asset_ids), 0)) AS miscounted_lists,
        list_distinct(flatten(list(asset_ids))) AS ids
    FROM splits
    GROUP BY dataset_id, split_name
), members AS (
    SELECT * EXCLUDE (ids), unnest(list_append(ids, NULL)) AS member FROM lists
)
SELECT dataset_id, split_name, list_count, miscounted_lists,
    count(member) AS members,
    count(member) FILTER (asset_id IS NULL) AS unknown_members,
    count(asset_id) FILTER ((known.data_name = dataset_info.data_name) IS NOT TRUE) AS foreign_members
FROM members
LEFT JOIN (SELECT DISTINCT asset_id, data_name FROM assets) AS known ON asset_id = member
LEFT JOIN dataset_info USING (dataset_id)
GROUP BY ALL
