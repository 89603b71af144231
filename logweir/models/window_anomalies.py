"""Compute anomaly scores for reported windows against per-collector baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    lit,
    log,
    max_by,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from logweir.functions.times import HOUR, MICROS_PER_SECOND, to_time_slot
from logweir.operators.joins import broadcast_if_small
from logweir.plans import reports
from logweir.plans.estimates import PERCENTILE_ACCURACY
from logweir.sources.workspace import checkpoint

ANOMALY_THRESHOLD = 4.0

_WINDOW_KEYS = ["collector", "window_start", "window_end"]
_BASELINE_KEYS = ["collector", "measure", "hour_of_day"]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def score_windows(
    window_reports: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute robust z-scores of traffic, latency and error rates per collector and window.

    The baseline is the collector's median (per hour of day for traffic) and the scale is its
    robust standard deviation, so incidents do not distort either. `anomaly_score` is the largest
    of the four absolute z-scores, and `main_cause` names that measure. A measure that cannot be
    computed for a window is null and does not affect its score.
    """
    measures = checkpoint(_compute_window_measures(window_reports))
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    baselines = checkpoint(
        measures.groupBy(*_BASELINE_KEYS).agg(
            quartiles[1].alias("usual"),
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
        )
    )
    # On these scales, a window of n requests has a sampling variance of about 1 / n.
    z_score = F.expr(
        "(value - usual) / sqrt(spread * spread + 1 / greatest(total_requests, 1))"
    )
    abs_z = F.abs("distance")
    return (
        measures.join(broadcast_if_small(baselines), _BASELINE_KEYS)
        .withColumn("distance", z_score)
        .groupBy(*_WINDOW_KEYS, "total_requests")
        .agg(
            *[
                F.max(when(col("measure") == name, col("distance"))).alias(f"{name}_z")
                for name in _variance_stabilized_measures()
            ],
            coalesce(F.max(abs_z), lit(0.0)).alias("anomaly_score"),
            max_by("measure", when(abs_z > 0, struct(abs_z, "measure"))).alias(
                "main_cause"
            ),
        )
        .withColumn("is_anomaly", col("anomaly_score") >= threshold)
    )


def _compute_window_measures(window_reports: DataFrame) -> DataFrame:
    """Deduplicate and merge partial reports, then unpivot to a `value` per window and `measure`."""
    windows = reports.merge_metrics(
        reports.with_mergeable_metrics(window_reports.distinct()), _WINDOW_KEYS
    )
    measure_cols = [
        expr.alias(name) for name, expr in _variance_stabilized_measures().items()
    ]
    hour = pmod(to_time_slot("window_start", HOUR), lit(24))
    return windows.unpivot(
        [*_WINDOW_KEYS, "total_requests"], measure_cols, "measure", "value"
    ).withColumn("hour_of_day", when(col("measure") == "traffic", hour).otherwise(-1))


def _variance_stabilized_measures() -> dict[str, Column]:
    """Log-transform traffic and latency and arcsine-transform error rates to stabilize variance."""
    window_seconds = (
        unix_micros("window_end") - unix_micros("window_start")
    ) / MICROS_PER_SECOND

    def arcsine_transform(count_col: str) -> Column:
        proportion = try_divide(count_col, "total_requests")
        return when(proportion.between(0, 1), 2 * asin(sqrt(proportion)))

    return {
        "traffic": log(try_divide("total_requests", window_seconds)),
        "latency": log("avg_response_time"),
        "client_errors": arcsine_transform("status_4xx"),
        "server_errors": arcsine_transform("status_5xx"),
    }
