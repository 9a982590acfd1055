-- The filenames that a dataset holds in more than one row.
SELECT data_name, filename,
    count(*) AS row_count, count(DISTINCT asset_id) AS asset_count, count(DISTINCT uri) AS uri_count
FROM assets
GROUP BY data_name, filename
HAVING count(*) > 1
