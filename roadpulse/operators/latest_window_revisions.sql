-- Latest stored revision of each window: greatest computed_at, then greatest id.
SELECT id, sensor_id, window_start, window_end, total_vehicle_count, avg_speed_window, congestion_index,
       is_congested, computed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY computed_at DESC, id DESC) AS rn
    FROM congestion_windows
)
WHERE rn = 1
