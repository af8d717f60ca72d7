-- Deployment ranking on the current local day.
WITH today AS (
    SELECT epoch_us(CAST(max(CAST(make_timestamp(epoch_us(ingested_at) + 19800000000) AS DATE)) AS TIMESTAMP))
           - 19800000000 AS lo
    FROM sensor_readings
),
h AS (
    SELECT x.sensor_id,
           CAST(((epoch_us(x.event_time) + 19800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
           CAST(SUM(x.vehicle_count) AS HUGEINT) AS v,
           CAST(SUM(CAST(x.avg_speed * 100 AS BIGINT)) AS HUGEINT) AS s,
           CAST(COUNT(*) AS HUGEINT) AS n
    FROM sensor_readings x, today t
    WHERE epoch_us(x.event_time) >= t.lo AND epoch_us(x.event_time) < t.lo + 86400000000
    GROUP BY 1, 2
),
a AS (
    SELECT x.sensor_id, COUNT(*) AS c
    FROM critical_alerts x, today t
    WHERE epoch_us(x.event_time) >= t.lo AND epoch_us(x.event_time) < t.lo + 86400000000
    GROUP BY 1
),
p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY v DESC, hour ASC) AS rn FROM h
    ) WHERE rn = 1
),
j AS (
    SELECT p.*, CAST(COALESCE(a.c, 0) AS HUGEINT) AS ac, 100 * p.v * (1 + COALESCE(a.c, 0)) * p.n AS num
    FROM p LEFT JOIN a ON a.sensor_id = p.sensor_id
),
sc AS (
    SELECT j.*,
           CASE WHEN s = 0 THEN NULL ELSE
               CAST(CAST(sign(num) * sign(s) * ((2 * abs(num) * 100 + abs(s)) // (2 * abs(s))) AS DECIMAL(38, 0))
                    * 0.01 AS DECIMAL(38, 2))
           END AS score,
           CAST(CAST(sign(s) * ((2 * abs(s) * 10 + 100 * n) // (200 * n)) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1))
               AS peak_speed
    FROM j
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS FIRST, sensor_id ASC) AS INTEGER) AS position,
       sensor_id AS junction,
       lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS peak_hour,
       CAST(v AS BIGINT) AS peak_vehicle_count,
       peak_speed AS peak_avg_speed_kmh,
       CAST(ac AS BIGINT) AS critical_alert_count,
       score AS deployment_score,
       CASE WHEN score >= 6.00 THEN 'DEPLOY POLICE' ELSE 'MONITOR' END AS action
FROM sc
