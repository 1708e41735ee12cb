-- Technicians per course by base, by company and overall.
WITH people AS (
    SELECT *, list_distinct([c FOR c IN string_split(courses, ', ') IF c != '']) AS labels,
        external_id IN (
            SELECT external_id FROM schedules
            WHERE is_deleted = 0 AND TIMESTAMP '2024-10-28 13:00:00' BETWEEN start_time AND end_time
        ) AS has_shift
    FROM drivers WHERE is_montor = 1
)
SELECT CASE grouping(company, base_location) WHEN 0 THEN 'base' WHEN 1 THEN 'company' ELSE 'all' END AS level,
    company, base_location, course,
    count(*) AS technicians,
    count(*) FILTER (regexp_matches(lower(access_group_short), 'lfs|afa')) AS work_alone,
    count(*) FILTER (has_shift) AS on_shift
FROM (SELECT *, unnest(if(len(labels) > 0, labels, [NULL])) AS course FROM people)
GROUP BY course, ROLLUP (company, base_location)
