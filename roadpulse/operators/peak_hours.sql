-- Busiest local hour per sensor on the current local day (earliest hour on ties).
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(ingested_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM sensor_readings
),
h AS (
    SELECT r.sensor_id,
           CAST(((epoch_us(r.event_time) + 19800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
           CAST(SUM(r.vehicle_count) AS HUGEINT) AS v,
           CAST(SUM(CAST(r.avg_speed * 100 AS BIGINT)) AS HUGEINT) AS s,
           CAST(COUNT(*) AS HUGEINT) AS n
    FROM sensor_readings r, today t
    WHERE epoch_us(r.event_time) >= t.lo AND epoch_us(r.event_time) < t.lo + 86400000000
    GROUP BY 1, 2
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY v DESC, hour ASC) AS rn FROM h
)
SELECT sensor_id,
       hour AS peak_hour,
       lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS peak_label,
       CAST(v AS BIGINT) AS peak_vehicle_count,
       CAST(CAST(sign(s) * ((2 * abs(s) * 10 + 100 * n) // (200 * n)) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1))
           AS peak_avg_speed_kmh
FROM p
WHERE rn = 1
