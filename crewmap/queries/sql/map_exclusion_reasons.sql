-- Why each driver is or is not on the map.
SELECT d.driver_id, p.vehicle_id,
    CASE WHEN d.is_montor IS DISTINCT FROM 1 THEN 'not_technician'
         WHEN NOT EXISTS (FROM vehicles v WHERE v.driver_id = d.driver_id) THEN 'no_vehicle'
         WHEN p.driver_id IS NULL THEN 'out_of_region'
         WHEN (p.external_id != '' AND p.asset_id != '') IS NOT TRUE THEN 'missing_key'
         WHEN row_number() OVER (
             PARTITION BY p.asset_id, p.external_id != ''
             ORDER BY p.last_updated NULLS FIRST, p.vehicle_id DESC
         ) > 1 THEN 'shared_asset'
         WHEN p.last_updated IS NULL THEN 'no_time'
         WHEN p.longitude > 8 THEN 'hidden'
         ELSE 'shown' END AS reason
FROM drivers d LEFT JOIN {{driver_map_points}} p ON p.driver_id = d.driver_id
