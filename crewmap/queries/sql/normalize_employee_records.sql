-- The staff list with comparable keys, real birth dates and the technician flag.
SELECT
    seq, employee_id,
    coalesce(right(regexp_replace(mobile_phone, '\P{Nd}', '', 'g'), 8), '') AS phone_key,
    coalesce(right(mobile_phone, 8), '') AS display_phone,
    if(email != '',
       split_part(lower(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '@', 1) || '@',
       '') AS email_key,
    if(regexp_full_match(birth_date, '\d{4}-\d\d?-\d\d?') AND birth_date >= '0001',
       try_cast(birth_date AS DATE), NULL) AS date_of_birth,
    if(regexp_matches(lower(title), 'montør|lærling') AND NOT contains(lower(title), 'tele'), 1, 0)
        AS is_montor
FROM employees
