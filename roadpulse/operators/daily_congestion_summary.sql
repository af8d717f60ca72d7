-- Per sensor and local day of window_start, over the latest revision of each window.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY computed_at DESC, id DESC) AS rn
        FROM congestion_windows
    ) WHERE rn = 1
)
SELECT sensor_id,
       CAST(make_timestamp(epoch_us(window_start) + 19800000000) AS DATE) AS day,
       COUNT(*) AS windows,
       COUNT(*) FILTER (WHERE is_congested) AS congested_windows,
       CAST(SUM(total_vehicle_count) AS BIGINT) AS total_vehicles,
       max(congestion_index) AS max_congestion_index
FROM latest
GROUP BY 1, 2
