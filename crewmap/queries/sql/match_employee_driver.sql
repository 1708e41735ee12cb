-- The driver that each employee matches, and whether it may be enriched.
SELECT seq, employee_id, rule, match_key, driver_id, outcome FROM {{employee_matches}}
