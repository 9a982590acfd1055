-- What importing the inbox adds to each dataset; new datasets are numbered by name.
WITH uploads AS (
    SELECT 's3a://inbox/' || object_name AS uri, string_split(object_name, '/') AS parts
    FROM stored_objects
    WHERE bucket = 'inbox' AND regexp_full_match(object_name, '(?is).*/.*\.(jpg|png|mp4|pcd)')
), new_assets AS (
    SELECT uri, parts[1] AS data_name, parts[-1] AS filename FROM uploads ANTI JOIN assets USING (uri)
), label_files AS (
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
), counted AS (
    SELECT data_name,
        (SELECT max(dataset_id) FROM dataset_info WHERE dataset_info.data_name = new_assets.data_name) AS known_id,
        count(DISTINCT uri) AS assets_added,
        count(line_no) AS annotations_added,
        count(DISTINCT uri) FILTER (fields[2] = 'train') AS train_assets,
        count(DISTINCT uri) FILTER (fields[2] = 'val') AS valid_assets,
        count(DISTINCT uri) FILTER (fields[2] = 'test') AS test_assets
    FROM new_assets LEFT JOIN (FROM lines WHERE is_well_formed) USING (uri)
    GROUP BY data_name
)
SELECT data_name,
    coalesce(known_id, (SELECT coalesce(max(dataset_id), -1) FROM dataset_info)
        + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY data_name)) AS dataset_id,
    known_id IS NULL AS is_new,
    assets_added, annotations_added, train_assets, valid_assets, test_assets
FROM counted
