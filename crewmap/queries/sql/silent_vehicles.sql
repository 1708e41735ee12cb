-- The technicians' tracked vehicles whose newest position is over two hours old.
WITH sightings AS (
    SELECT asset_id, location_timestamp FROM {{accepted_reports}}
    UNION ALL SELECT asset_id, location_timestamp FROM {{scan_contractor_json}}
), times AS (
    SELECT vehicle_id, location_timestamp AS seen FROM vehicles
    UNION ALL SELECT vehicle_id, s.location_timestamp FROM vehicles JOIN sightings s USING (asset_id)
)
SELECT vehicle_id, asset_id, driver_id,
    max(seen) FILTER (seen <= TIMESTAMPTZ '2024-10-28 12:00:00Z') AS last_seen,
    (epoch_us(TIMESTAMPTZ '2024-10-28 12:00:00Z') - epoch_us(last_seen)) // 60000000 AS silent_minutes
FROM vehicles JOIN drivers USING (driver_id) JOIN times USING (vehicle_id)
WHERE is_montor = 1 AND unit_type IS DISTINCT FROM 'CsvImport'
GROUP BY vehicle_id, asset_id, driver_id
HAVING last_seen IS NULL OR last_seen < TIMESTAMPTZ '2024-10-28 10:00:00Z'
