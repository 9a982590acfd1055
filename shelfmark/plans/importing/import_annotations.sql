-- The status, asset and category of every label line.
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
), linked AS (
    SELECT file_path, line_no, is_well_formed,
        (SELECT min(asset_id) FROM assets WHERE assets.uri = lines.uri) AS asset,
        (SELECT min(category_id) FROM categories WHERE lower(trim(name, ' ')) = nullif(label, '')) AS category
    FROM lines
)
SELECT file_path, line_no::INT AS line_no,
    CASE
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN asset IS NULL THEN 'unknown_file'
        WHEN category IS NULL THEN 'unknown_label'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN asset END AS asset_id,
    CASE WHEN status = 'ok' THEN category END AS category_id
FROM linked
