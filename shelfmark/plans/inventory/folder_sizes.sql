-- Files and bytes below every folder. Thousandths of a megabyte are rounded in integers, halves to even.
WITH placed AS (
    SELECT bucket, size_bytes, last_modified,
        unnest([left(object_name, n) FOR n IN range(length(object_name) + 1) IF n = 0 OR object_name[n] = '/'])
            AS folder
    FROM stored_objects
    WHERE NOT ends_with(object_name, '/')
)
SELECT bucket, folder,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    ((total_bytes::HUGEINT * 1000 + 524287 + (total_bytes::HUGEINT * 1000 // 1048576) % 2) // 1048576)::DOUBLE
        / 1000 AS size_mb,
    max(last_modified) AS last_modified
FROM placed
GROUP BY bucket, folder
