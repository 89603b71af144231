SELECT
    collector,
    count(*) AS row_count,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 5000000) AS over_5s,
    count(*) FILTER (delay > 300000000) AS over_300s,
    list(delay ORDER BY delay)[50 * count(*) // 100 + 1] AS p50_delay_us,
    list(delay ORDER BY delay)[95 * count(*) // 100 + 1] AS p95_delay_us,
    list(delay ORDER BY delay)[99 * count(*) // 100 + 1] AS p99_delay_us,
    max(delay) AS max_delay_us
FROM (SELECT collector, epoch_us(received_at) - epoch_us(ts) AS delay FROM access_log)
WHERE delay IS NOT NULL
GROUP BY collector
