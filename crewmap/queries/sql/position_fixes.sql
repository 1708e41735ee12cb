-- The accepted reports that have a time and a possible position.
SELECT *, location_timestamp AS fix_time, if(longitude > 8 OR latitude < 61, 0, 1) AS visible
FROM {{accepted_reports}}
WHERE location_timestamp IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude != 0 AND longitude != 0
