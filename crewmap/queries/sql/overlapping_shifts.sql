-- The pairs of shifts for which one person is booked at once.
WITH shifts AS (
    SELECT *,
        row_number() OVER (ORDER BY start_time, end_time, vakt_location NULLS FIRST, external_id) AS place
    FROM (SELECT DISTINCT * FROM schedules)
    WHERE is_deleted = 0 AND external_id != '' AND end_time > start_time
)
SELECT a.external_id,
    a.start_time AS a_start, a.end_time AS a_end, a.vakt_location AS a_location,
    b.start_time AS b_start, b.end_time AS b_end, b.vakt_location AS b_location,
    date_sub('second', b.start_time, least(a.end_time, b.end_time)) AS overlap_seconds,
    a.vakt_location IS NOT DISTINCT FROM b.vakt_location AS same_location
FROM shifts a
JOIN shifts b ON a.external_id = b.external_id AND a.place < b.place AND b.start_time < a.end_time
