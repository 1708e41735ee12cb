-- The vehicle table after the telematics feed. Inserted rows have no id.
WITH changes AS (
    SELECT r.* EXCLUDE (seq, polled_at, external_id, reject_reason), link.driver_id,
        0::DOUBLE AS speed, location_timestamp AS last_updated
    FROM {{accepted_reports}} r
    LEFT JOIN (
        SELECT external_id, min(driver_id) AS driver_id FROM {{drivers_after_telematics}} GROUP BY ALL
    ) link ON link.external_id = r.external_id
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY seq DESC) = 1
)
SELECT *, 'kept' AS action FROM vehicles ANTI JOIN changes USING (asset_id)
UNION ALL BY NAME
SELECT c.*, v.vehicle_id, v.status, if(v.vehicle_id IS NULL, 'inserted', 'updated') AS action
FROM changes c LEFT JOIN vehicles v ON v.asset_id = c.asset_id
