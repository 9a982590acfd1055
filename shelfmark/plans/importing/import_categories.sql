-- The labels that no category has, numbered in the order of their name.
WITH label_files AS (
    SELECT 's3a://' || bucket || '/' || object_name AS file_path,
        string_split_regex(decode(content), '\r?\n') AS texts
    FROM stored_objects
    WHERE ends_with(object_name, '.csv')
), lines AS (
    SELECT file_path, line_no, string_split(text, ',') AS fields,
        regexp_replace(file_path, '[^/]*$', '') || fields[1] AS uri,
        lower(trim(fields[3], ' ')) AS label,
        len(fields) = 7
            AND len([n FOR n IN fields[4:] IF regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?')]) = 4 AS is_well_formed
    FROM (SELECT file_path, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no FROM label_files)
    WHERE text <> ''
)
SELECT label AS name,
    (SELECT coalesce(max(category_id), -1) FROM categories) + row_number() OVER (ORDER BY label) AS category_id,
    count(*) AS line_count
FROM lines
WHERE is_well_formed AND label <> ''
    AND NOT EXISTS (SELECT 1 FROM categories WHERE lower(trim(categories.name, ' ')) = label)
GROUP BY label
