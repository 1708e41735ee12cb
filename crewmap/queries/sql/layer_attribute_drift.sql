-- The outdated texts of features that get no edit.
WITH texts AS (
    SELECT object_id, asset_id, to_json(c.shown) AS stored, to_json(c) AS fresh,
        unnest(['name', 'access_group', 'phone', 'email', 'job_position', 'external_id', 'courses',
                'base_location', 'vakt_location', 'color', 'make', 'model', 'license_plate', 'company'])
            AS attribute
    FROM {{layer_comparison}} c
    WHERE op IS NULL AND object_id IS NOT NULL AND asset_id IS NOT NULL
)
SELECT object_id, attribute, asset_id, stored ->> attribute AS layer_value, fresh ->> attribute AS fresh_value
FROM texts
WHERE layer_value IS DISTINCT FROM fresh_value
