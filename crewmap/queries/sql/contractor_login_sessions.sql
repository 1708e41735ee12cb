-- Each login of a contractor person to a vehicle.
SELECT
    asset_id, external_id, logged_in_since,
    min(polled_at) AS first_seen,
    max(polled_at) AS last_seen,
    count(DISTINCT payload_id) AS sightings,
    count(DISTINCT payload_id) FILTER (status = 'active') AS active_sightings,
    bool_or(skilled) AS skilled
FROM {{scan_contractor_json}}
WHERE asset_id IS NOT NULL AND external_id IS NOT NULL AND logged_in_since IS NOT NULL
GROUP BY ALL
