WITH latest AS (
    SELECT * FROM congestion_windows
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY computed_at DESC, id DESC) = 1
), marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY sensor_id ORDER BY window_start) IS DISTINCT FROM window_start AS starts
    FROM latest
    WHERE is_congested
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY window_start) AS run
    FROM marked
)
SELECT sensor_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
    sum(total_vehicle_count)::BIGINT AS total_vehicles, max(congestion_index) AS max_congestion_index
FROM numbered
GROUP BY sensor_id, run
