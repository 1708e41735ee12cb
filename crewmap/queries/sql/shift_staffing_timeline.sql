-- Each post's time cut into stretches with a steady number of people.
WITH counted AS (
    SELECT vakt_location, from_time, to_time, count(external_id) AS on_shift
    FROM {{post_presence}}
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vakt_location ORDER BY from_time)
        - row_number() OVER (PARTITION BY vakt_location, on_shift ORDER BY from_time) AS stretch
    FROM counted
)
SELECT vakt_location, min(from_time) AS from_time, max(to_time) AS to_time, on_shift
FROM numbered
GROUP BY vakt_location, on_shift, stretch
