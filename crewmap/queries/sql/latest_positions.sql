-- Each vehicle's newest position by its own clock.
SELECT asset_id, fix_time, seq, external_id, latitude, longitude, is_moving, visible
FROM {{position_fixes}}
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fix_time DESC, seq DESC) = 1
