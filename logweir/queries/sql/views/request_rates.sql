-- At each arrival, the arrivals of the last minute and the dashboard's capped rate.
SELECT
    entry_id,
    arrival,
    arrival + 1 - min(arrival) OVER (ORDER BY epoch_us(received_at) RANGE 59999999 PRECEDING)
        AS uncapped_count,
    least(uncapped_count, 100) AS rate
FROM requests
