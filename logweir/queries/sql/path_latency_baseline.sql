WITH RECURSIVE passes (path, request_count, kept) AS (
    SELECT lenient_path, count(*), list(response_time) FROM requests WHERE time_ok GROUP BY ALL
    UNION ALL
    SELECT path, request_count, [time FOR time IN kept IF time - limit_rt <= 1e-7]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) AS limit_rt FROM passes)
    WHERE list_max(kept) - limit_rt > 1e-7
)
SELECT
    path,
    request_count,
    len(kept) AS kept_count,
    list_avg(kept) AS baseline_rt,
    baseline_rt + 3 * list_stddev_pop(kept) AS limit_rt
FROM passes
QUALIFY len(kept) = min(len(kept)) OVER (PARTITION BY path)
