-- Reporting and moving vehicles per quarter hour and map cell.
SELECT to_timestamp(floor(epoch(fix_time) / 900) * 900) AS window_start,
    floor(latitude * 8)::BIGINT AS cell_y, floor(longitude * 4)::BIGINT AS cell_x,
    count(*) AS reports, count(DISTINCT asset_id) AS assets,
    count(DISTINCT asset_id) FILTER (is_moving = 1) AS moving_assets
FROM {{position_fixes}}
WHERE abs(epoch_us(polled_at) - epoch_us(fix_time)) <= 3600000000
GROUP BY ALL
