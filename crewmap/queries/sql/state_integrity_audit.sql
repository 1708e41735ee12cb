-- The stored rows with a missing key, a repeated key or a broken link.
WITH keyed(entity, row_id, key) AS (
    SELECT 'driver', driver_id, external_id FROM drivers
    UNION ALL SELECT 'vehicle', vehicle_id, asset_id FROM vehicles
    UNION ALL SELECT 'feature', object_id, f.attributes.asset_id FROM layer_features f
)
SELECT entity, row_id, 'repeated_key' AS finding, count(*) OVER (PARTITION BY entity, key) AS sharing_rows
FROM keyed WHERE key != '' QUALIFY sharing_rows > 1
UNION ALL
SELECT entity, row_id, 'missing_key', NULL FROM keyed WHERE coalesce(key, '') = ''
UNION ALL
SELECT 'vehicle', vehicle_id, 'repeated_serial', count(*) OVER (PARTITION BY serial_no) AS sharing_rows
FROM vehicles WHERE serial_no != '' QUALIFY sharing_rows > 1
UNION ALL
SELECT 'vehicle', vehicle_id, 'unknown_driver', NULL
FROM vehicles ANTI JOIN drivers USING (driver_id) WHERE driver_id IS NOT NULL
UNION ALL
SELECT 'vehicle', vehicle_id, 'no_position', NULL
FROM vehicles WHERE coalesce(latitude, 0) = 0 OR coalesce(longitude, 0) = 0
