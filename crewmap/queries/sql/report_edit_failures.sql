-- Every failed update with its error, one row per detail line.
WITH failures AS (
    SELECT call_id, object_id, unnest(r.error) FROM edit_results r WHERE success IS NOT TRUE
), places AS (
    SELECT *, unnest(if(len(details) > 0, range(len(details)), [-1]))::INT AS detail_pos FROM failures
)
SELECT call_id, object_id, detail_pos, code, description, details[detail_pos + 1] AS detail FROM places
