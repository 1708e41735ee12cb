-- The drivers after the contractor's feed.
SELECT
    if(action = 'inserted', NULL, driver_id) AS stored_id,
    external_id, name, email, phone_number, job_position, base_location, company, is_montor,
    prevent_update, created_at, updated_at, action
FROM {{drivers_after_contractor}}
