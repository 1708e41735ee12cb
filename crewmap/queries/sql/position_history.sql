-- One row per asset and time of fix.
SELECT asset_id, fix_time, timezone('Europe/Oslo', fix_time)::DATE AS local_date, seq, external_id, serial_no,
    latitude, longitude, is_moving, odometer
FROM {{position_fixes}}
QUALIFY seq = max(seq) OVER (PARTITION BY asset_id, fix_time)
