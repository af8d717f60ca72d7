-- Five-minute windows in which a sensor raised at least two distinct alerts.
WITH d AS (
    SELECT DISTINCT sensor_id, event_time, vehicle_count, avg_speed FROM critical_alerts
),
w AS (
    SELECT sensor_id,
           epoch_us(event_time) - (epoch_us(event_time) % 300000000) AS ws,
           COUNT(*) AS alerts,
           min(avg_speed) AS min_speed,
           CAST(SUM(CAST(avg_speed * 100 AS BIGINT)) AS HUGEINT) AS s
    FROM d
    GROUP BY 1, 2
)
SELECT sensor_id,
       to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 300000000) // 1000000) AS window_end,
       alerts,
       min_speed,
       CAST(CAST(sign(s) * ((2 * abs(s) + alerts) // (2 * alerts)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS mean_speed
FROM w
WHERE alerts >= 2
