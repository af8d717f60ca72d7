-- 24 rows per sensor active on the current local day, zero for silent hours.
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(ingested_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM sensor_readings
),
day_rows AS (
    SELECT r.sensor_id,
           CAST(((epoch_us(r.event_time) + 19800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
           r.vehicle_count
    FROM sensor_readings r, today t
    WHERE epoch_us(r.event_time) >= t.lo AND epoch_us(r.event_time) < t.lo + 86400000000
),
sums AS (SELECT sensor_id, hour, SUM(vehicle_count) AS v FROM day_rows GROUP BY 1, 2),
grid AS (
    SELECT s.sensor_id, CAST(h.hour AS INTEGER) AS hour
    FROM (SELECT DISTINCT sensor_id FROM day_rows) s, range(24) h(hour)
)
SELECT g.sensor_id, g.hour, CAST(COALESCE(m.v, 0) AS BIGINT) AS total_vehicles
FROM grid g LEFT JOIN sums m ON m.sensor_id = g.sensor_id AND m.hour = g.hour
