-- The layer after the edits.
WITH after AS (
    SELECT object_id, unnest(f.attributes), f.geometry.x AS x, f.geometry.y AS y, 'kept' AS action
    FROM layer_features f ANTI JOIN {{reconcile_layer}} USING (object_id)
    UNION ALL BY NAME SELECT *, 'updated' AS action FROM {{project_feature_updates}}
    UNION ALL BY NAME SELECT *, 'added' AS action FROM {{project_feature_adds}}
)
SELECT object_id AS stored_id, asset_id, id, external_id, name, phone, company, last_updated, is_active,
    has_shift, vakt_location, visible, is_safety_leader, x, y, action
FROM after
