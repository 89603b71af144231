SELECT
    entry_id,
    collector,
    own_window AS own_window_start,
    max(own_window) OVER (ORDER BY arrival) AS open_window_start,
    (epoch_us(open_window_start) - epoch_us(own_window)) // 5000000 AS windows_behind
FROM requests
QUALIFY own_window < open_window_start
