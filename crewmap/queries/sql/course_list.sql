-- The catalogue courses that each employee has completed, in catalogue order.
WITH catalogue(place, course_id, label) AS (
    VALUES (1, 'C41', 'Truck'), (2, 'C07', 'Drone'), (3, 'C88', 'Crane'), (4, 'C23', 'Chainsaw'),
           (5, 'C15', 'Lift'), (6, 'C62', 'Substation')
)
SELECT employee_id, coalesce(string_agg(label, ', ' ORDER BY place), '') AS courses,
    count(label)::INT AS course_count
FROM (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM course_completions JOIN catalogue USING (course_id)) USING (employee_id)
GROUP BY employee_id
