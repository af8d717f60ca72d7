-- Volume and unrounded mean speed per local day, hour and sensor over the whole log.
SELECT CAST(make_timestamp(epoch_us(event_time) + 19800000000) AS DATE) AS day,
       CAST(((epoch_us(event_time) + 19800000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
       sensor_id,
       CAST(SUM(vehicle_count) AS BIGINT) AS total_vehicles,
       CAST(SUM(CAST(avg_speed * 100 AS BIGINT)) AS DOUBLE) / (COUNT(*) * 100.0) AS avg_hourly_speed
FROM sensor_readings
GROUP BY 1, 2, 3
