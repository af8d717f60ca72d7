WITH once AS (
    SELECT min(id) AS id, sensor_id, event_time, vehicle_count, avg_speed
    FROM sensor_readings
    GROUP BY sensor_id, event_time, vehicle_count, avg_speed
), ordered AS (
    SELECT *, lag(event_time) OVER before AS previous_event_time, lag(avg_speed) OVER before AS previous_speed
    FROM once
    WINDOW before AS (PARTITION BY sensor_id ORDER BY event_time, id)
)
SELECT id, sensor_id, event_time, vehicle_count, avg_speed, previous_event_time, previous_speed
FROM ordered
WHERE avg_speed < 10 AND previous_speed >= 10
