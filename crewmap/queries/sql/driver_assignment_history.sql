-- Who had which vehicle from when to when.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY seq)
        - row_number() OVER (PARTITION BY asset_id, external_id ORDER BY seq) AS run
    FROM {{accepted_reports}}
), runs AS (
    SELECT asset_id, min(seq) AS first_seq, external_id, arg_min(polled_at, seq) AS valid_from,
        count(*) AS reports
    FROM numbered
    GROUP BY asset_id, external_id, run
)
SELECT * EXCLUDE (reports),
    lead(valid_from) OVER (PARTITION BY asset_id ORDER BY first_seq) AS valid_to, reports
FROM runs
