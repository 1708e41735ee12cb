-- Each silence of over two hours, ended or not.
SELECT asset_id, polled_at AS last_heard, polled_at + INTERVAL 2 HOUR AS alert_at,
    lead(polled_at) OVER (PARTITION BY asset_id ORDER BY polled_at) AS heard_again
FROM (SELECT DISTINCT asset_id, polled_at FROM telematics_reports WHERE asset_id != '')
QUALIFY coalesce(heard_again, (SELECT max(polled_at) FROM telematics_reports)) > alert_at
