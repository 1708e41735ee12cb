-- The driver table after the contractor's feed, with what happened to each row.
WITH people AS (
    SELECT external_id, name, phone_number, '' AS email, TIMESTAMPTZ '2024-10-28 12:00:00Z' AS updated_at
    FROM {{scan_contractor_json}}
    WHERE skilled AND external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY payload_id DESC, pos DESC) = 1
)
SELECT d.* EXCLUDE (external_id, name, email, phone_number, updated_at), p.*, 'updated' AS action
FROM drivers d JOIN people p ON p.external_id = d.external_id AND d.prevent_update = 0
UNION ALL BY NAME
SELECT d.*, if(p.external_id IS NULL, 'kept', 'locked') AS action
FROM drivers d LEFT JOIN people p ON p.external_id = d.external_id
WHERE p.external_id IS NULL OR d.prevent_update IS DISTINCT FROM 0
UNION ALL BY NAME
SELECT p.*, (1::BIGINT << 62) + row_number() OVER (ORDER BY external_id) AS driver_id,
    'contractor' AS company, 'Driver' AS job_position, 'Unknown' AS base_location, 0 AS is_montor,
    0 AS prevent_update, updated_at AS created_at, 'inserted' AS action
FROM people p ANTI JOIN drivers USING (external_id)
