-- The assets that main and a target both changed, differently, compared column by column.
WITH base AS (
    SELECT DISTINCT asset_id, assets AS old FROM assets
), puts AS (
    SELECT branch, asset_id, struct_pack(*COLUMNS(* EXCLUDE (edit_id, branch, committed_at, is_delete))) AS state
    FROM branch_edits
    QUALIFY row_number() OVER (PARTITION BY branch, asset_id ORDER BY committed_at DESC, edit_id DESC) = 1
        AND NOT is_delete
), compared AS (
    SELECT branch AS target_branch, asset_id,
        concat_ws(
            ',',
            if(list_unique([[old.data_name], [ours.data_name], [theirs.data_name]]) = 3, 'data_name', NULL),
            if(list_unique([[old.filename], [ours.filename], [theirs.filename]]) = 3, 'filename', NULL),
            if(list_unique([[old.uri], [ours.uri], [theirs.uri]]) = 3, 'uri', NULL),
            if(list_unique([[old.source_type], [ours.source_type], [theirs.source_type]]) = 3, 'source_type', NULL),
            if(list_unique([[old.width], [ours.width], [theirs.width]]) = 3, 'width', NULL),
            if(list_unique([[old.height], [ours.height], [theirs.height]]) = 3, 'height', NULL),
            if(list_unique([[old.depth], [ours.depth], [theirs.depth]]) = 3, 'depth', NULL),
            if(list_unique([[old.duration], [ours.duration], [theirs.duration]]) = 3, 'duration', NULL),
            if(list_unique([[old.point_count], [ours.point_count], [theirs.point_count]]) = 3, 'point_count', NULL),
            if(list_unique([[old.sensor_id], [ours.sensor_id], [theirs.sensor_id]]) = 3, 'sensor_id', NULL),
            if(list_unique([[old.frame_rate], [ours.frame_rate], [theirs.frame_rate]]) = 3, 'frame_rate', NULL),
            if(list_unique([[old.timestamp], [ours.timestamp], [theirs.timestamp]]) = 3, 'timestamp', NULL),
            if(list_unique([[old.location], [ours.location], [theirs.location]]) = 3, 'location', NULL)
        ) AS clashing_columns,
        struct_pack(
            data_name := if(theirs.data_name IS DISTINCT FROM old.data_name, theirs, ours).data_name,
            filename := if(theirs.filename IS DISTINCT FROM old.filename, theirs, ours).filename,
            uri := if(theirs.uri IS DISTINCT FROM old.uri, theirs, ours).uri,
            source_type := if(theirs.source_type IS DISTINCT FROM old.source_type, theirs, ours).source_type,
            width := if(theirs.width IS DISTINCT FROM old.width, theirs, ours).width,
            height := if(theirs.height IS DISTINCT FROM old.height, theirs, ours).height,
            depth := if(theirs.depth IS DISTINCT FROM old.depth, theirs, ours).depth,
            duration := if(theirs.duration IS DISTINCT FROM old.duration, theirs, ours).duration,
            point_count := if(theirs.point_count IS DISTINCT FROM old.point_count, theirs, ours).point_count,
            sensor_id := if(theirs.sensor_id IS DISTINCT FROM old.sensor_id, theirs, ours).sensor_id,
            frame_rate := if(theirs.frame_rate IS DISTINCT FROM old.frame_rate, theirs, ours).frame_rate,
            timestamp := if(theirs.timestamp IS DISTINCT FROM old.timestamp, theirs, ours).timestamp,
            location := if(theirs.location IS DISTINCT FROM old.location, theirs, ours).location
        ) AS merged
    FROM base
    JOIN (SELECT asset_id, state AS ours FROM puts WHERE branch = 'main') USING (asset_id)
    JOIN (SELECT branch, asset_id, state AS theirs FROM puts WHERE branch <> 'main') USING (asset_id)
    WHERE ours IS DISTINCT FROM old AND theirs IS DISTINCT FROM old AND ours IS DISTINCT FROM theirs
)
SELECT target_branch, asset_id, clashing_columns = '' AS is_resolved, clashing_columns,
    unnest(if(clashing_columns = '', merged, NULL))
FROM compared
