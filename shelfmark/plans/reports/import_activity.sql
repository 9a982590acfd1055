-- The distinct imports per organization and UTC month.
WITH accounts AS (
    FROM annotate_user QUALIFY user_id = min(user_id) OVER (PARTITION BY username)
)
SELECT organization, strftime(make_timestamp(epoch_us(import_time)), '%Y-%m') AS month,
    count(*) AS import_count,
    count(DISTINCT username) AS user_count,
    list_sort(list_distinct(list(dataset_name))) AS datasets
FROM (SELECT DISTINCT * FROM import_user) LEFT JOIN accounts USING (username)
GROUP BY ALL
