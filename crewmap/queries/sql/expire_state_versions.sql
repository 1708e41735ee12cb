-- The vehicles of versions 1, 3 and 4, where each version has taken the loads up to its own in turn.
WITH versions(version) AS (VALUES (1), (3), (4)
), loads AS (
    SELECT DISTINCT seq, driver,
        1 + (polled_at >= TIMESTAMPTZ '2024-10-26 00:00:00Z')::INT
            + (polled_at >= TIMESTAMPTZ '2024-10-27 00:00:00Z')::INT
            + (polled_at >= TIMESTAMPTZ '2024-10-28 00:00:00Z')::INT AS load
    FROM telematics_reports
), people AS (
    SELECT version, driver.external_id, driver.name
    FROM loads JOIN versions ON load <= version
    WHERE driver.external_id != ''
    QUALIFY row_number() OVER (PARTITION BY version, driver.external_id ORDER BY load DESC, seq DESC) = 1
), named AS (
    SELECT v.version, d.driver_id, d.external_id,
        if(p.external_id IS NOT NULL AND d.prevent_update = 0, p.name, d.name) AS name
    FROM drivers d CROSS JOIN versions v
    LEFT JOIN people p ON p.version = v.version AND p.external_id = d.external_id
), linked AS (
    SELECT version, external_id, name FROM named
    QUALIFY row_number() OVER (PARTITION BY version, external_id ORDER BY driver_id) = 1
    UNION ALL
    SELECT * FROM people ANTI JOIN drivers USING (external_id)
), changes AS (
    SELECT version, r.*
    FROM {{accepted_reports}} r JOIN loads USING (seq) JOIN versions ON load <= version
    QUALIFY row_number() OVER (PARTITION BY version, asset_id ORDER BY load DESC, seq DESC) = 1
)
SELECT c.version, v.vehicle_id AS stored_id, c.asset_id, c.serial_no, v.status, c.latitude, c.longitude,
    c.location_timestamp AS last_updated, d.external_id AS driver_key, d.name AS driver_name
FROM changes c
LEFT JOIN vehicles v ON v.asset_id = c.asset_id
LEFT JOIN linked d ON d.version = c.version AND d.external_id = c.external_id
UNION ALL
SELECT n.version, v.vehicle_id, v.asset_id, v.serial_no, v.status, v.latitude, v.longitude,
    v.last_updated, d.external_id, d.name
FROM vehicles v CROSS JOIN versions n
LEFT JOIN named d ON d.version = n.version AND d.driver_id = v.driver_id
WHERE NOT EXISTS (FROM changes c WHERE c.version = n.version AND c.asset_id = v.asset_id)
