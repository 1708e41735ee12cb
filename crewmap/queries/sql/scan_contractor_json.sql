-- The records of the contractor's readable responses.
WITH arrays AS (
    SELECT payload_id, polled_at, (CASE WHEN json_valid(body) THEN body END) -> '$[*]' AS items
    FROM contractor_payloads
), elements AS (
    SELECT payload_id, polled_at, generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item
    FROM arrays
), parts AS (
    SELECT *, item -> 'LastPosition' AS place, item -> 'LoggedInPerson' AS person,
        list_transform(
            [item ->> '$.LastPosition.TimestampUtc', item ->> '$.LoggedInPerson.VehicleLoggedInSinceUtc'],
            lambda t: CASE
                WHEN regexp_full_match(
                    t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(regexp_replace(t, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END
        ) AS times
    FROM elements
)
SELECT
    payload_id, pos, polled_at,
    nullif(item ->> 'Id', '0') AS asset_id,
    nullif(person ->> 'Id', '0') AS external_id,
    coalesce(item ->> 'RegNumber', '') AS license_plate,
    coalesce(item ->> 'Name', '') AS make,
    coalesce(person ->> 'Name', '') AS name,
    coalesce(person ->> 'Phone', '') AS phone_number,
    if((item ->> '$.Status.Id') = '1', 'active', 'inactive') AS status,
    (place ->> 'Latitude')::DOUBLE AS latitude,
    (place ->> 'Longitude')::DOUBLE AS longitude,
    if(json_exists(place, '$.SpeedKmh'), (place ->> 'SpeedKmh')::DOUBLE, 0) AS speed,
    if(json_exists(place, '$.Bearing'), (place ->> 'Bearing')::DOUBLE, 0) AS direction,
    times[1] AS location_timestamp,
    times[2] AS logged_in_since,
    coalesce(list_contains(person ->> '$.Properties[*]', 'Energimontør'), false) AS skilled,
    CASE WHEN NOT skilled THEN NULL
         WHEN external_id IS NULL THEN 'no_person_id'
         WHEN asset_id IS NULL THEN 'no_asset'
         WHEN json_type(item, '$.Status') = 'NULL' THEN 'null_status'
         WHEN (place ->> 'TimestampUtc') IS NOT NULL AND times[1] IS NULL THEN 'bad_time'
    END AS reject_reason
FROM parts
