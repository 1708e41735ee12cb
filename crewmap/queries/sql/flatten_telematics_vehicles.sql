-- Each telematics report once, as a flat row with its reject reason.
SELECT DISTINCT
    seq, polled_at, asset_id,
    nullif(r.driver.external_id, '') AS external_id,
    r.unit.serial_number AS serial_no,
    r.license_plate.number AS license_plate,
    r.manufacturer.name AS make,
    r.model.name AS model,
    vin, color,
    r.unit.type AS unit_type,
    coalesce(r.location.latitude, 0) AS latitude,
    coalesce(r.location.longitude, 0) AS longitude,
    r.location.course AS direction,
    coalesce(r.location.accuracy, 0) AS accuracy,
    coalesce(r.location.in_movement::INT, 0) AS is_moving,
    r.location.signal_source AS signal_source,
    r.odometer.value / 1000 AS odometer,
    fuel_type, fuel_consumption,
    CASE WHEN regexp_full_match(
             time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
         THEN try_cast(regexp_replace(time_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
    END AS location_timestamp,
    CASE WHEN coalesce(asset_id, '') = '' THEN 'no_asset'
         WHEN r.location IS NULL THEN 'no_location'
         WHEN time_text IS NOT NULL AND location_timestamp IS NULL THEN 'bad_time'
    END AS reject_reason
FROM (SELECT *, t.location.timestamp AS time_text FROM telematics_reports t) r
