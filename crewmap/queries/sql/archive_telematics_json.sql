-- The main fields of each report, exactly as received.
SELECT DISTINCT
    seq, polled_at, asset_id,
    r.location.latitude AS latitude,
    r.location.longitude AS longitude,
    r.location.timestamp AS time_text,
    r.odometer.value AS odometer_value,
    r.driver.name AS driver_name,
    r.location IS NOT NULL AS has_location,
    r.driver IS NOT NULL AS has_driver
FROM telematics_reports r
