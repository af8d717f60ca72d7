-- Five-minute windows recomputed from every stored reading.
WITH w AS (
    SELECT sensor_id,
           epoch_us(event_time) - (epoch_us(event_time) % 300000000) AS ws,
           CAST(SUM(vehicle_count) AS HUGEINT) AS v,
           CAST(SUM(CAST(avg_speed * 100 AS BIGINT)) AS HUGEINT) AS s,
           CAST(COUNT(*) AS HUGEINT) AS n
    FROM sensor_readings
    GROUP BY 1, 2
),
m AS (
    SELECT *,
           v * (6000 * n - s) AS p,
           900000 * n AS q
    FROM w
),
r AS (
    SELECT *,
           CAST(CAST(sign(p) * ((2 * abs(p) * 10000 + q) // (2 * q)) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4))
               AS idx
    FROM m
)
SELECT sensor_id,
       to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 300000000) // 1000000) AS window_end,
       CAST(v AS BIGINT) AS total_vehicle_count,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(5, 2)) AS avg_speed_window,
       idx AS congestion_index,
       10 * p > 6 * q AS is_congested
FROM r
