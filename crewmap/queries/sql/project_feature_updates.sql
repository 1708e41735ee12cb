-- Everything that each changed feature is rewritten with.
SELECT
    object_id, coalesce(c.shown.id, object_id) AS id, name, access_group, phone, direction, last_updated,
    asset_id, external_id, is_active, has_shift, vakt_location, visible, email, job_position, is_montor,
    courses, base_location, color, make, model, license_plate, is_safety_leader, can_work_alone,
    0 AS is_learner, company, x, y, wkid
FROM {{layer_comparison}} c
WHERE op = 'update'
