-- Each branch's whole version compared with the base.
WITH branches (branch) AS (
    SELECT DISTINCT branch FROM branch_edits
), base AS (
    SELECT DISTINCT asset_id, assets AS state FROM assets
), latest AS (
    SELECT branch, asset_id, is_delete,
        struct_pack(*COLUMNS(* EXCLUDE (edit_id, branch, committed_at, is_delete))) AS state
    FROM branch_edits
    QUALIFY row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) = 1
), versions AS (
    SELECT branch, asset_id, state FROM (FROM branches, base) ANTI JOIN latest USING (branch, asset_id)
    UNION ALL SELECT branch, asset_id, state FROM latest SEMI JOIN branches USING (branch) WHERE NOT is_delete
), compared AS (
    SELECT branch, asset_id, bases.state AS old, versions.state AS new
    FROM (FROM branches, base) AS bases FULL JOIN versions USING (branch, asset_id)
)
SELECT branch, asset_id,
    CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'deleted' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        CASE WHEN old.data_name IS DISTINCT FROM new.data_name THEN 'data_name' END,
        CASE WHEN old.filename IS DISTINCT FROM new.filename THEN 'filename' END,
        CASE WHEN old.uri IS DISTINCT FROM new.uri THEN 'uri' END,
        CASE WHEN old.source_type IS DISTINCT FROM new.source_type THEN 'source_type' END,
        CASE WHEN old.width IS DISTINCT FROM new.width THEN 'width' END,
        CASE WHEN old.height IS DISTINCT FROM new.height THEN 'height' END,
        CASE WHEN old.depth IS DISTINCT FROM new.depth THEN 'depth' END,
        CASE WHEN old.duration IS DISTINCT FROM new.duration THEN 'duration' END,
        CASE WHEN old.point_count IS DISTINCT FROM new.point_count THEN 'point_count' END,
        CASE WHEN old.sensor_id IS DISTINCT FROM new.sensor_id THEN 'sensor_id' END,
        CASE WHEN old.frame_rate IS DISTINCT FROM new.frame_rate THEN 'frame_rate' END,
        CASE WHEN old.timestamp IS DISTINCT FROM new.timestamp THEN 'timestamp' END,
        CASE WHEN old.location IS DISTINCT FROM new.location THEN 'location' END
    ) END AS changed_columns
FROM compared
WHERE old IS DISTINCT FROM new
