-- Every driver's number of vehicles, and the one with the lowest id.
SELECT d.driver_id, external_id, count(vehicle_id) OVER (PARTITION BY d.driver_id) AS vehicle_count,
    vehicle_id, asset_id, license_plate
FROM drivers d LEFT JOIN vehicles v ON v.driver_id = d.driver_id
QUALIFY row_number() OVER (PARTITION BY d.driver_id ORDER BY vehicle_id) = 1
