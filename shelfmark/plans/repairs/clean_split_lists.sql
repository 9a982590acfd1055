-- Each list's distinct members that assets holds, in the order of their first mention.
WITH lists AS MATERIALIZED (
    SELECT *, row_number() OVER () AS list_no FROM splits
), members AS (
    SELECT list_no, asset_id, min(place) AS place
    FROM (SELECT list_no, unnest(asset_ids) AS asset_id, generate_subscripts(asset_ids, 1) AS place FROM lists)
    SEMI JOIN assets USING (asset_id)
    GROUP BY list_no, asset_id
)
SELECT DISTINCT dataset_id, split_name, list(asset_id ORDER BY place) AS asset_ids, count(*)::INTEGER AS count
FROM lists JOIN members USING (list_no)
GROUP BY list_no, dataset_id, split_name
