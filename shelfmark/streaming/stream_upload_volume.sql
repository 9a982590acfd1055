-- The totals per bucket and UTC day, computed in one batch.
SELECT bucket, make_timestamp(epoch_us(last_modified))::DATE AS day,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    max(size_bytes) AS largest_bytes
FROM stored_objects
WHERE NOT ends_with(object_name, '/')
GROUP BY ALL
