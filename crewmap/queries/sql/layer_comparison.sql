-- Every feature and every wanted feature side by side, with the edit that follows, if any.
WITH wanted AS (
    SELECT * REPLACE (floor(epoch_us(last_updated) / 1000)::BIGINT AS last_updated),
        epoch_us(last_updated) AS micros,
        access_group_name AS access_group,
        coalesce(right(phone_number, 8), '') AS phone,
        if(contains(lower(access_group_short), 'lfs'), 1, 0) AS is_safety_leader,
        if(regexp_matches(lower(access_group_short), 'lfs|afa'), 1, 0) AS can_work_alone,
        longitude AS x, latitude AS y, 4326 AS wkid
    FROM {{driver_map_points}}
    WHERE external_id != '' AND asset_id != ''
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY micros NULLS FIRST, vehicle_id DESC) = 1
)
SELECT w.*, f.object_id, f.attributes AS shown,
    CASE WHEN w.asset_id IS NULL THEN if(f.attributes.company = 'partner', NULL, 'delete')
         WHEN micros IS NULL THEN NULL
         WHEN f.object_id IS NULL THEN 'add'
         WHEN f.attributes.last_updated IS NULL THEN NULL
         WHEN micros > (f.attributes.last_updated + 60000) * 1000
             OR f.attributes.is_active IS DISTINCT FROM w.is_active
             OR f.attributes.has_shift IS DISTINCT FROM w.has_shift
             OR f.attributes.visible = 0 THEN 'update'
    END AS op,
    CASE op WHEN 'add' THEN 1 WHEN 'update' THEN if(x > 8 OR y < 61, 0, 1) END AS visible
FROM wanted w FULL JOIN layer_features f ON f.attributes.asset_id = w.asset_id
