-- The edits for the map, with the merged tables standing in for the stored ones.
WITH merged_drivers AS MATERIALIZED {{drivers_after_telematics}},
merged_vehicles AS MATERIALIZED {{vehicles_after_telematics}}
SELECT * FROM (
    WITH drivers AS (FROM merged_drivers), vehicles AS (FROM merged_vehicles)
    SELECT * FROM {{reconcile_layer}}
)
