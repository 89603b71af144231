SELECT
    collector,
    max(window_end) OVER earlier AS gap_start,
    window_start AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM window_reports
WHERE window_start < window_end
WINDOW earlier AS (
    PARTITION BY collector ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY gap_start < gap_end
