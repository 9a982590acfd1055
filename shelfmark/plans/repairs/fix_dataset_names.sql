-- The listed names that each asset's name could stand for.
WITH listed AS (
    SELECT lower(trim(data_name, ' ')) AS form, list(DISTINCT data_name) AS names
    FROM dataset_info
    GROUP BY form
), judged AS (
    SELECT DISTINCT asset_id, data_name, names[1] AS listed_name,
        CASE
            WHEN list_contains(names, data_name) THEN 'listed'
            WHEN len(names) = 1 THEN 'fixed'
            ELSE 'unresolved'
        END AS status
    FROM assets LEFT JOIN listed ON form = lower(trim(data_name, ' '))
)
SELECT asset_id, data_name AS old_data_name,
    CASE WHEN status = 'fixed' THEN listed_name ELSE data_name END AS data_name,
    status
FROM judged
