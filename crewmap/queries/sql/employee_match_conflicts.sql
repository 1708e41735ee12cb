-- The matches where several drivers fit, or several people claim one driver.
SELECT
    seq, employee_id, rule, driver_id, fitting_drivers,
    count(DISTINCT employee_id) OVER claims + count(*) FILTER (employee_id IS NULL) OVER claims
        AS claiming_employees,
    seq = max(seq) OVER claims AS is_last
FROM {{employee_matches}}
WHERE outcome IN ('matched', 'locked')
WINDOW claims AS (PARTITION BY driver_id)
QUALIFY fitting_drivers > 1 OR claiming_employees > 1
