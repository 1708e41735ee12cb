-- For every full hour, each technician's last fix of the two hours before.
WITH offered AS (
    SELECT *, to_timestamp((floor(epoch(fix_time) / 3600) + unnest([0, 1, 2])) * 3600) AS at_time
    FROM {{position_history}}
    WHERE latitude > 61 AND external_id IN (SELECT external_id FROM drivers WHERE is_montor = 1)
)
SELECT at_time, external_id, asset_id, fix_time, latitude, longitude, if(longitude > 8, 0, 1) AS visible,
    EXISTS (
        FROM schedules s
        WHERE s.external_id = o.external_id AND is_deleted = 0
            AND timezone('Europe/Oslo', at_time) BETWEEN start_time AND end_time
    )::INT AS has_shift
FROM offered o
WHERE fix_time BETWEEN at_time - INTERVAL 2 HOUR AND at_time
QUALIFY row_number() OVER (PARTITION BY at_time, external_id ORDER BY fix_time DESC, seq DESC) = 1
