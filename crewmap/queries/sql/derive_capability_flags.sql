-- Who is a safety leader, may work alone, or is a learner.
SELECT
    employee_id,
    if(access_group_short = 'LfS', 1, 0) AS is_safety_leader,
    if(access_group_short IN ('LfS', 'AfA'), 1, 0) AS can_work_alone,
    if(contains(lower(last_area), 'lærling'), 1, 0) AS is_learner
FROM {{resolve_access_level}}
