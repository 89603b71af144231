"""Exact response time statistics per path. Invalid response times are always excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
)

from logweir.functions.paths import lenient_path
from logweir.functions.times import HOUR, floor_time, utc_date
from logweir.functions.validation import is_valid_response_time
from logweir.operators import percentiles
from logweir.operators.joins import broadcast_if_small
from logweir.operators.ordered import (
    group_min,
    assign_slices,
    with_sliced_running_aggregates,
    sum_before,
)
from logweir.operators.ranking import top_per_group
from logweir.sources.workspace import checkpoint

# Floating-point tolerance: a response time must exceed the limit by this much to be an outlier.
_OUTLIER_MARGIN = 1e-7


def filter_valid_latencies(log: DataFrame) -> DataFrame:
    """Keep rows with a valid response time and add their `path`."""
    return log.filter(is_valid_response_time()).withColumn("path", lenient_path())


def path_latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute the mean, median, p95 and maximum response time for each path."""
    return (
        percentiles.rank_values(filter_valid_latencies(log), ["path"], "response_time")
        .groupBy("path")
        .agg(
            percentiles.row_count().alias("request_count"),
            percentiles.mean().alias("avg_rt"),
            percentiles.median().alias("median_rt"),
            percentiles.nearest_rank(95).alias("p95_rt"),
            F.max("value").alias("max_rt"),
        )
    )


def slowest_requests(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` slowest requests with their path's overall median latency."""
    requests = filter_valid_latencies(log.filter(isnotnull("ts"))).select(
        floor_time("ts", HOUR).alias("hour_start"), "entry_id", "path", "response_time"
    )
    order = [desc("response_time"), "entry_id"]
    slowest = checkpoint(
        top_per_group(requests, ["hour_start"], order, top_n, "slow_rank")
    )
    slow_path_rows = requests.join(
        broadcast_if_small(slowest.select("path")), "path", "left_semi"
    )
    medians = (
        percentiles.rank_values(slow_path_rows, ["path"], "response_time")
        .groupBy("path")
        .agg(percentiles.median().alias("path_median_rt"))
    )
    return slowest.join(medians, "path").select(
        "hour_start", "slow_rank", "entry_id", "path", "response_time", "path_median_rt"
    )


def latency_regressions(log: DataFrame, min_requests: int = 20) -> DataFrame:
    """Compare each path's daily p95 with the previous day's, if both days reach `min_requests`."""
    requests = filter_valid_latencies(log.filter(isnotnull("ts"))).withColumn(
        "log_date", utc_date("ts")
    )
    by_date = Window.partitionBy("path").orderBy("log_date")
    is_consecutive = date_diff("log_date", lag("log_date").over(by_date)) == 1
    return (
        percentiles.rank_values(requests, ["path", "log_date"], "response_time")
        .filter(col("total") >= min_requests)
        .groupBy("path", "log_date")
        .agg(
            percentiles.row_count().alias("request_count"),
            percentiles.nearest_rank(95).alias("p95_rt"),
        )
        .withColumn(
            "previous_p95_rt", when(is_consecutive, lag("p95_rt").over(by_date))
        )
        .filter(isnotnull("previous_p95_rt"))
        .withColumn("p95_ratio", try_divide("p95_rt", "previous_p95_rt"))
    )


def path_latency_baseline(log: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute each path's baseline latency and alert limit using one-sided sigma clipping.

    An outlier lies more than `deviations` (at least 1) standard deviations above the mean of the
    remaining values, and outliers are dropped until none is left. No iteration is needed: the
    remaining values are always a prefix of the sorted response times, and dropping outliers can
    only lower the limit. Clipping therefore converges on the longest prefix whose maximum is within
    its own limit, and running sums give the limit of every prefix.
    """
    if deviations < 1:
        raise ValueError("deviations must be at least 1")
    kept_count = col("kept_count")
    mean = col("excess_sum") / col("kept_count")
    stddev = sqrt(greatest(col("square_sum") / kept_count - mean * mean, lit(0.0)))
    converged_count = when(
        col("value") - col("limit_rt") <= _OUTLIER_MARGIN, kept_count
    )
    return (
        _prefix_moments(
            percentiles.count_values(
                filter_valid_latencies(log), ["path"], "response_time"
            )
        )
        .withColumn("baseline_rt", col("fastest") + mean)
        .withColumn("limit_rt", col("baseline_rt") + deviations * stddev)
        .groupBy("path")
        .agg(
            percentiles.row_count().alias("request_count"),
            F.max(converged_count).alias("kept_count"),
            max_by("baseline_rt", converged_count).alias("baseline_rt"),
            max_by("limit_rt", converged_count).alias("limit_rt"),
        )
    )


def _prefix_moments(value_counts: DataFrame) -> DataFrame:
    """Compute the running count, sum and sum of squares of each path's sorted response times.

    Values are shifted by the path's minimum, which keeps the variance numerically stable
    when they are large and nearly equal.
    """
    terms = {
        "kept_count": col("copies"),
        "excess_sum": expr("copies * (value - fastest)"),
        "square_sum": expr("copies * (value - fastest) * (value - fastest)"),
    }
    sliced = assign_slices(value_counts, ["path", "value"])
    with_min = with_sliced_running_aggregates(
        sliced, ["path"], ["value"], fastest=group_min("value")
    )
    prior_sums = {name: sum_before(term) for name, term in terms.items()}
    return with_sliced_running_aggregates(
        with_min, ["path"], ["value"], **prior_sums
    ).withColumns({name: col(name) + term for name, term in terms.items()})
