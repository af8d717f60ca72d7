-- Alerts per sensor on the alert log's current local day (Asia/Colombo, +05:30).
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(alerted_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM critical_alerts
)
SELECT a.sensor_id, COUNT(*) AS critical_alert_count
FROM critical_alerts a, today t
WHERE epoch_us(a.event_time) >= t.lo AND epoch_us(a.event_time) < t.lo + 86400000000
GROUP BY a.sensor_id
