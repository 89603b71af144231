SELECT
    entry_id,
    uncapped_count,
    rate AS requests_last_minute,
    (sum(rate) OVER (ORDER BY arrival ROWS 99 PRECEDING))::BIGINT AS rate_sum
FROM request_rates
