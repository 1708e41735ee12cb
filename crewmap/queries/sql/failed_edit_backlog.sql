-- The features that have only failed since their last success.
SELECT r.object_id, count(*) AS failures, first(sent_at ORDER BY call_id) AS failing_since,
    max(call_id) AS last_call_id, last(r.error.code ORDER BY call_id) AS last_code,
    f.object_id IS NOT NULL AS in_layer, f.attributes.asset_id AS asset_id
FROM edit_results r LEFT JOIN layer_features f ON f.object_id = r.object_id
WHERE NOT EXISTS (
    FROM edit_results s WHERE s.object_id = r.object_id AND s.success AND s.call_id >= r.call_id
)
GROUP BY ALL
