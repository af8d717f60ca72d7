-- Per sensor and local day: readings, volume, 2-place mean speed and alerts.
WITH r AS (
    SELECT sensor_id, CAST(make_timestamp(epoch_us(event_time) + 19800000000) AS DATE) AS day,
           CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(vehicle_count) AS BIGINT) AS v,
           CAST(SUM(CAST(avg_speed * 100 AS BIGINT)) AS HUGEINT) AS s
    FROM sensor_readings GROUP BY 1, 2
),
a AS (
    SELECT sensor_id, CAST(make_timestamp(epoch_us(event_time) + 19800000000) AS DATE) AS day, COUNT(*) AS c
    FROM critical_alerts GROUP BY 1, 2
)
SELECT COALESCE(r.sensor_id, a.sensor_id) AS sensor_id,
       COALESCE(r.day, a.day) AS day,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS readings,
       COALESCE(r.v, 0) AS total_vehicles,
       CAST(CAST(sign(r.s) * ((2 * abs(r.s) + r.n) // (2 * r.n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2))
           AS avg_speed,
       COALESCE(a.c, 0) AS alerts
FROM r FULL OUTER JOIN a ON a.sensor_id = r.sensor_id AND a.day = r.day
