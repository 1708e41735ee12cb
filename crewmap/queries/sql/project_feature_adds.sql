-- Everything that each new feature starts with.
SELECT asset_id, name, access_group, phone, direction, last_updated, external_id, is_active, has_shift,
    vakt_location, visible, x, y, wkid
FROM {{layer_comparison}}
WHERE op = 'add'
