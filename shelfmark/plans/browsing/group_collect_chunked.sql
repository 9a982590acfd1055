-- Each split's distinct annotation ids in lists of 1,000.
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY split_name ORDER BY annotation_id) + 999) // 1000 AS chunk_no
    FROM (SELECT DISTINCT split_name, annotation_id FROM annotations)
)
SELECT split_name, chunk_no, list(annotation_id ORDER BY annotation_id) AS annotation_ids, count(*)::INT AS count
FROM numbered
GROUP BY split_name, chunk_no
