-- A key repeats if it has fewer distinct values than the table has rows.
WITH checked (table_name, key_columns, has_duplicates) AS (
    SELECT 'annotations', 'annotation_id',
        count(DISTINCT row(annotation_id)) < count(*) FROM annotations
    UNION ALL SELECT 'assets', 'asset_id',
        count(DISTINCT row(asset_id)) < count(*) FROM assets
    UNION ALL SELECT 'assets', 'uri',
        count(DISTINCT row(uri)) < count(*) FROM assets
    UNION ALL SELECT 'assets', 'data_name,filename',
        count(DISTINCT row(data_name, filename)) < count(*) FROM assets
    UNION ALL SELECT 'categories', 'category_id',
        count(DISTINCT row(category_id)) < count(*) FROM categories
    UNION ALL SELECT 'categories', 'name',
        count(DISTINCT row(name)) < count(*) FROM categories
    UNION ALL SELECT 'dataset_info', 'data_name',
        count(DISTINCT row(data_name)) < count(*) FROM dataset_info
    UNION ALL SELECT 'splits', 'dataset_id,split_name',
        count(DISTINCT row(dataset_id, split_name)) < count(*) FROM splits
    UNION ALL SELECT 'stored_objects', 'bucket,object_name',
        count(DISTINCT row(bucket, object_name)) < count(*) FROM stored_objects
    UNION ALL SELECT 'table_snapshots', 'snapshot_id',
        count(DISTINCT row(snapshot_id)) < count(*) FROM table_snapshots
)
SELECT * FROM checked
