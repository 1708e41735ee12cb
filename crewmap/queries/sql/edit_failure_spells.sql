-- Each run of a feature's failed updates, and the success that ended it.
WITH numbered AS (
    SELECT *, count(*) FILTER (success) OVER (PARTITION BY object_id ORDER BY call_id DESC) AS spell
    FROM edit_results
), spells AS (
    SELECT object_id, min(call_id) AS first_call_id, first(sent_at ORDER BY call_id) AS failing_since,
        count(*) FILTER (success IS NOT TRUE) AS failures, count(*) FILTER (success IS NULL) AS unanswered,
        last(numbered.error.code ORDER BY call_id) FILTER (success IS NOT TRUE) AS last_code,
        min(sent_at) FILTER (success) AS recovered_at
    FROM numbered GROUP BY object_id, spell
)
SELECT *,
    if(recovered_at < failing_since, 0, (epoch_us(recovered_at) - epoch_us(failing_since)) // 1000000)
        AS stale_seconds
FROM spells WHERE failures > 0
