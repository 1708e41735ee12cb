-- The flat reports that pass validation.
SELECT * FROM {{flatten_telematics_vehicles}} WHERE reject_reason IS NULL
