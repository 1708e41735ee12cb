-- Each technician's newest vehicle in the region, with their shifts at the run time.
WITH running AS (
    SELECT external_id, count(*) AS shifts,
        first(vakt_location ORDER BY start_time, vakt_location NULLS FIRST) AS vakt_location
    FROM schedules
    WHERE is_deleted = 0 AND TIMESTAMP '2024-10-28 13:00:00' BETWEEN start_time AND end_time
    GROUP BY external_id
)
SELECT
    d.driver_id, vehicle_id, asset_id, d.external_id, name, phone_number, email, job_position,
    base_location, company, is_montor, access_group_name, access_group_short, courses, created_at,
    latitude, longitude, direction, last_updated, unit_type, color, license_plate, make, model, status,
    coalesce(shifts, 0) AS shift_count,
    vakt_location,
    if(shifts > 0, 1, 0) AS has_shift,
    if(shifts > 0 OR status = 'active', 1, 0) AS is_active
FROM drivers d
JOIN vehicles v ON v.driver_id = d.driver_id
LEFT JOIN running r ON r.external_id = d.external_id
WHERE is_montor = 1 AND latitude > 61 AND longitude != 0
QUALIFY row_number() OVER (
    PARTITION BY d.driver_id ORDER BY last_updated DESC NULLS LAST, vehicle_id NULLS LAST, asset_id) = 1
ORDER BY last_updated DESC NULLS LAST, vehicle_id
