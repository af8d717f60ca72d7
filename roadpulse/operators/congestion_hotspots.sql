-- Per local day of window_start, the ten most congested windows among latest revisions.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY computed_at DESC, id DESC) AS rn
        FROM congestion_windows
    ) WHERE rn = 1
),
ranked AS (
    SELECT *,
           CAST(make_timestamp(epoch_us(window_start) + 19800000000) AS DATE) AS day,
           CAST(row_number() OVER (
               PARTITION BY CAST(make_timestamp(epoch_us(window_start) + 19800000000) AS DATE)
               ORDER BY congestion_index DESC, sensor_id ASC, window_start ASC) AS INTEGER) AS rank
    FROM latest
)
SELECT day, rank, sensor_id, window_start, total_vehicle_count, avg_speed_window, congestion_index
FROM ranked
WHERE rank <= 10
