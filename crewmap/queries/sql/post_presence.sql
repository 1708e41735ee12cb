-- Between every two consecutive shift bounds at a post, each person who is there; null for nobody.
WITH shifts AS (
    SELECT * FROM schedules
    WHERE is_deleted = 0 AND external_id != '' AND vakt_location != '' AND end_time > start_time
), bounds AS (
    SELECT DISTINCT vakt_location, unnest([start_time, end_time]) AS from_time FROM shifts
), steps AS (
    SELECT *, lead(from_time) OVER (PARTITION BY vakt_location ORDER BY from_time) AS to_time FROM bounds
)
SELECT DISTINCT t.*, s.external_id
FROM steps t
LEFT JOIN shifts s ON s.vakt_location = t.vakt_location AND start_time <= from_time AND from_time < end_time
WHERE to_time IS NOT NULL
