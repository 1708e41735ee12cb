-- Every employee with the rule that applies, and the lowest of the drivers that fit.
WITH keyed AS (
    SELECT e.*, n.date_of_birth, n.is_montor,
        CASE WHEN mobile_phone != '' THEN 'phone' WHEN email != '' THEN 'email'
             WHEN employee_number != '' THEN 'number' END AS rule,
        CASE rule WHEN 'phone' THEN phone_key WHEN 'email' THEN email_key
                  WHEN 'number' THEN employee_number END AS match_key,
        email != '' AND company_name = 'OWN AS'
            OR mobile_phone != '' AND (hired_company_name = 'CONTRACTOR AS' OR company_name = 'Partner AS')
            AS eligible
    FROM employees e JOIN {{normalize_employee_records}} n USING (seq)
)
SELECT e.*, d.driver_id, count(d.driver_id) OVER (PARTITION BY seq) AS fitting_drivers,
    CASE WHEN eligible IS NOT TRUE THEN 'ineligible' WHEN d.driver_id IS NULL THEN 'unmatched'
         WHEN d.prevent_update = 1 THEN 'locked' ELSE 'matched' END AS outcome
FROM keyed e
LEFT JOIN drivers d ON match_key NOT IN ('', '@') AND CASE rule
    WHEN 'phone' THEN ends_with(d.phone_number, match_key)
    WHEN 'email' THEN starts_with(lower(d.email), match_key)
    ELSE d.external_id = match_key END
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY d.driver_id) = 1
