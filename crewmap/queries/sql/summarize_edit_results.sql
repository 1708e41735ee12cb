-- How many updates of each request succeeded.
SELECT call_id, min(sent_at) AS sent_at, count(*) AS sent, count(*) FILTER (success) AS succeeded,
    count(*) FILTER (success IS NOT TRUE) AS failed
FROM edit_results
GROUP BY call_id
