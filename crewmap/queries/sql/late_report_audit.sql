-- How often late reports overwrote each vehicle's newer position.
WITH timed AS (
    SELECT asset_id, seq, location_timestamp AS own,
        max(location_timestamp) OVER (PARTITION BY asset_id ORDER BY seq) AS newest
    FROM {{accepted_reports}}
    WHERE location_timestamp IS NOT NULL
)
SELECT asset_id, count(*) AS reports, count(*) FILTER (own < newest) AS late_reports,
    max(epoch_us(newest) - epoch_us(own)) / 1000000 AS max_behind_seconds,
    max(own) AS newest_time, arg_max(own, seq) AS last_time, last_time < newest_time AS ends_stale
FROM timed
GROUP BY asset_id
