-- Each time that a vehicle leaves or enters the visible area.
WITH advancing AS (
    SELECT * FROM {{position_fixes}}
    QUALIFY (fix_time > max(fix_time) OVER (
        PARTITION BY asset_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
)
SELECT seq, asset_id, if(visible = 1, 'enter', 'exit') AS event, fix_time, external_id, latitude, longitude
FROM advancing
QUALIFY visible != lag(visible) OVER (PARTITION BY asset_id ORDER BY seq)
