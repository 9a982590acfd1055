-- The stored mask files per top folder.
SELECT split_part(object_name, '/', 1) AS folder,
    count(*) AS file_count,
    sum(length(hex(content)) // 2)::BIGINT AS content_bytes
FROM stored_objects
WHERE 's3a://' || bucket || '/' || object_name IN (SELECT geometry.file_ref.uri FROM annotations)
GROUP BY folder
