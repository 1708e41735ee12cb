-- The drivers after the nightly enrichment.
WITH matched AS (
    SELECT * REPLACE (coalesce(nullif(email, ''), 'Unkown') AS email)
    FROM {{employee_matches}} WHERE outcome = 'matched'
), applied AS (
    SELECT *, arg_min(email, seq) FILTER (trim(email, ' ') != '') OVER (PARTITION BY driver_id) AS first_email
    FROM matched QUALIFY seq = max(seq) OVER (PARTITION BY driver_id)
)
SELECT
    d.driver_id,
    if(trim(d.email, ' ') != '', d.email, coalesce(first_email, e.email)) AS email,
    coalesce(nullif(title, ''), 'Unkown') AS job_position,
    coalesce(nullif(department_name, ''), 'Unkown') AS base_location,
    coalesce(nullif(a.access_group_short, ''), 'Unkown') AS access_group_short,
    coalesce(nullif(a.access_group_name, ''), 'Unkown') AS access_group_name,
    coalesce(c.courses, '') AS courses,
    e.date_of_birth, e.is_montor, TIMESTAMPTZ '2024-10-28 12:00:00Z' AS updated_at, true AS enriched
FROM drivers d
JOIN applied e ON e.driver_id = d.driver_id
LEFT JOIN {{resolve_access_level}} a ON a.employee_id = e.employee_id
LEFT JOIN {{course_list}} c ON c.employee_id = e.employee_id
UNION ALL
SELECT driver_id, email, job_position, base_location, access_group_short, access_group_name, courses,
    date_of_birth, is_montor, updated_at, false
FROM drivers ANTI JOIN applied USING (driver_id)
