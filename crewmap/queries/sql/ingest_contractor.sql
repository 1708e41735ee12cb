-- The vehicles after the contractor's feed, each with its driver's key.
WITH merged_drivers AS {{drivers_after_contractor}},
changes AS (
    SELECT asset_id, d.driver_id, license_plate, make, status, latitude, longitude, speed, direction,
        location_timestamp, TIMESTAMPTZ '2024-10-28 12:00:00Z' AS last_updated
    FROM {{scan_contractor_json}} r
    JOIN merged_drivers d ON d.external_id = r.external_id AND d.company = 'contractor'
    WHERE skilled AND reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY payload_id DESC, pos DESC, d.driver_id) = 1
), merged AS (
    SELECT *, 'kept' AS action FROM vehicles ANTI JOIN changes USING (asset_id)
    UNION ALL BY NAME
    SELECT c.*, vehicle_id, serial_no, model, vin, color, unit_type, accuracy, is_moving, signal_source,
        odometer, fuel_type, fuel_consumption, notes, if(vehicle_id IS NULL, 'inserted', 'updated') AS action
    FROM changes c LEFT JOIN vehicles v ON v.asset_id = c.asset_id
)
SELECT
    v.vehicle_id AS stored_id,
    v.asset_id,
    if(d.action = 'inserted', NULL, v.driver_id) AS stored_driver_id,
    d.external_id AS driver_key,
    v.* EXCLUDE (vehicle_id, asset_id, driver_id)
FROM merged v LEFT JOIN merged_drivers d ON d.driver_id = v.driver_id
