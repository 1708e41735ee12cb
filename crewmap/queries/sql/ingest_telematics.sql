-- The vehicles after the telematics feed, each with its driver's key.
SELECT
    v.vehicle_id AS stored_id,
    v.asset_id,
    if(d.action = 'inserted', NULL, v.driver_id) AS stored_driver_id,
    d.external_id AS driver_key,
    v.* EXCLUDE (vehicle_id, asset_id, driver_id)
FROM {{vehicles_after_telematics}} v
LEFT JOIN {{drivers_after_telematics}} d ON d.driver_id = v.driver_id
