-- Volume and unrounded mean speed per local hour and sensor on the current local day.
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(ingested_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM sensor_readings
)
SELECT CAST(((epoch_us(r.event_time) + 19800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
       r.sensor_id,
       CAST(SUM(r.vehicle_count) AS BIGINT) AS total_vehicles,
       CAST(SUM(CAST(r.avg_speed * 100 AS BIGINT)) AS DOUBLE) / (COUNT(*) * 100.0) AS avg_hourly_speed
FROM sensor_readings r, today t
WHERE epoch_us(r.event_time) >= t.lo AND epoch_us(r.event_time) < t.lo + 86400000000
GROUP BY 1, 2
