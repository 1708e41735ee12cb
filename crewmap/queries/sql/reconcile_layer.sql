-- The edits that bring the map in line with drivers and vehicles.
SELECT op, object_id, coalesce(asset_id, c.shown.asset_id) AS asset_id, external_id, name, last_updated,
    is_active, has_shift, visible, x, y
FROM {{layer_comparison}} c
WHERE op IS NOT NULL
