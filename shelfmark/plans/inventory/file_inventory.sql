-- The objects of the bucket media. Thousandths of a megabyte are rounded in integers, halves to even.
SELECT 's3a://' || bucket || '/' || object_name AS file_path,
    string_split(object_name, '/')[-1] AS file_name,
    ((size_bytes::HUGEINT * 1000 + 524287 + (size_bytes::HUGEINT * 1000 // 1048576) % 2) // 1048576)::DOUBLE
        / 1000 AS size_mb,
    last_modified
FROM stored_objects
WHERE bucket = 'media'
