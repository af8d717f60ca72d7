-- Sensors with a reading on the reading log's current local day (Asia/Colombo, +05:30).
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(ingested_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM sensor_readings
)
SELECT DISTINCT r.sensor_id
FROM sensor_readings r, today t
WHERE epoch_us(r.event_time) >= t.lo AND epoch_us(r.event_time) < t.lo + 86400000000
