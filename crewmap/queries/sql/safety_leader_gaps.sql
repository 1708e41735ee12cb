-- The periods in which a post has people but no safety leader.
WITH marked AS (
    SELECT vakt_location, from_time, to_time, list(external_id) AS present,
        count(external_id) > 0 AND count(leader) = 0 AS unled
    FROM {{post_presence}}
    LEFT JOIN (
        SELECT DISTINCT external_id AS leader FROM drivers WHERE contains(lower(access_group_short), 'lfs')
    ) ON leader = external_id
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT unled) OVER (PARTITION BY vakt_location ORDER BY from_time) AS gap
    FROM marked
)
SELECT vakt_location, min(from_time) AS from_time, max(to_time) AS to_time,
    list_unique(flatten(list(present)))::BIGINT AS people
FROM numbered
WHERE unled
GROUP BY vakt_location, gap
