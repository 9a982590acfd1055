-- The bounds of every page of 500 annotations by id.
SELECT page_no, min(annotation_id) AS first_id, max(annotation_id) AS last_id, count(*)::INT AS row_count
FROM (SELECT annotation_id, (row_number() OVER (ORDER BY annotation_id) + 499) // 500 AS page_no FROM annotations)
GROUP BY page_no
