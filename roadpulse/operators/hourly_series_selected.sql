-- The 24-hour series of the sensor of the newest stored reading on the current local day.
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(ingested_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM sensor_readings
),
chosen AS (
    SELECT sensor_id FROM sensor_readings ORDER BY ingested_at DESC, id DESC LIMIT 1
),
sums AS (
    SELECT CAST(((epoch_us(r.event_time) + 19800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
           SUM(r.vehicle_count) AS v
    FROM sensor_readings r, today t, chosen c
    WHERE epoch_us(r.event_time) >= t.lo AND epoch_us(r.event_time) < t.lo + 86400000000
      AND r.sensor_id = c.sensor_id
    GROUP BY 1
)
SELECT (SELECT sensor_id FROM chosen) AS sensor_id,
       list(CAST(COALESCE(m.v, 0) AS BIGINT) ORDER BY h.hour) AS volumes
FROM range(24) h(hour) LEFT JOIN sums m ON m.hour = h.hour
