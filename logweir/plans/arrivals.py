"""Collector arrival metrics: rates, delays, late records and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    unix_micros,
)

from logweir.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    add_seconds,
    to_time_slot,
)
from logweir.operators import percentiles
from logweir.operators.ordered import (
    max_before,
    with_running_aggregates,
    sum_before,
    with_trailing_sums,
)
from logweir.operators.ranking import most_frequent
from logweir.operators.trailing import EVENT_ORDER, build_frame_events
from logweir.plans.windows import WINDOW_SECONDS, window_start
from logweir.schemas import ARRIVAL_ORDER

# The dashboard's buffer size in records. It caps the rate and sets how many rates are summed.
RATE_POINTS = 100


def requests_last_minute(log: DataFrame, points: int = RATE_POINTS) -> DataFrame:
    """Compute each record's trailing one-minute count, capped dashboard rate and rolling rate sum."""
    events = build_frame_events(
        log.select(*ARRIVAL_ORDER), MINUTE * MICROS_PER_SECOND - 1
    ).drop("received_at")
    running_counts = with_running_aggregates(
        events,
        [],
        EVENT_ORDER,
        position=sum_before(expr("IF(enters, 1, 0)")),
        departed=sum_before(expr("IF(enters, 0, 1)")),
    )
    rates = (
        running_counts.filter("enters")
        .selectExpr("entry_id", "position", "position + 1 - departed AS uncapped_count")
        .withColumn("requests_last_minute", least("uncapped_count", lit(points)))
    )
    rate_sums = with_trailing_sums(
        rates, "position", rate_sum=("requests_last_minute", points)
    )
    return rate_sums.drop("position")


def late_records(log: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Find records that arrive after a record from a newer window, with their lag in windows."""
    windowed = log.filter(isnotnull("ts")).select(
        *ARRIVAL_ORDER, "collector", window_start(seconds).alias("own_window_start")
    )
    lag_expr = f"(unix_seconds(open_window_start) - unix_seconds(own_window_start)) div {seconds}"
    return (
        with_running_aggregates(
            windowed,
            [],
            ARRIVAL_ORDER,
            open_window_start=max_before("own_window_start"),
        )
        .filter("own_window_start < open_window_start")
        .withColumn("windows_behind", expr(lag_expr))
        .drop("received_at")
    )


def arrival_delay_profile(log: DataFrame) -> DataFrame:
    """Compute the exact distribution of request-to-arrival delay for each collector."""
    delays = log.withColumn("delay", unix_micros("received_at") - unix_micros("ts"))
    delay = col("value")
    return (
        percentiles.rank_values(delays, ["collector"], "delay")
        .groupBy("collector")
        .agg(
            percentiles.row_count().alias("row_count"),
            percentiles.row_count(delay < 0).alias("early_rows"),
            percentiles.row_count(delay > 5 * MICROS_PER_SECOND).alias("over_5s"),
            percentiles.row_count(delay > 300 * MICROS_PER_SECOND).alias("over_300s"),
            *[
                percentiles.nearest_rank(p).alias(f"p{p}_delay_us")
                for p in (50, 95, 99)
            ],
            F.max(delay).alias("max_delay_us"),
        )
    )


def collector_throughput(log: DataFrame) -> DataFrame:
    """Compute mean and peak records per second for each collector and arrival hour.

    `peak_at` is the first second in which the peak was reached.
    """
    return (
        log.groupBy("collector", floor_time("received_at", 1).alias("second"))
        .count()
        .groupBy("collector", floor_time("second", HOUR).alias("hour_start"))
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") / HOUR).alias("mean_per_second"),
            F.max("count").alias("peak_per_second"),
            most_frequent("second", "count").alias("peak_at"),
        )
    )


def collector_silences(log: DataFrame, min_seconds: int = 5 * MINUTE) -> DataFrame:
    """Find gaps longer than `min_seconds` in each collector's arrivals.

    `backlog_rows` counts the rows received at the instant the gap ended, and `rows_elsewhere` those
    received by other collectors during it. Together they distinguish an outage from low traffic.
    """
    arrivals = log.groupBy("collector", "received_at").agg(count("*").alias("n"))
    # Union the gap boundaries with all arrivals. On equal timestamps, a gap's start sorts after the
    # arrivals and its end before them, so their running counts differ by the rows inside the gap.
    gap_bounds = _find_arrival_gaps(arrivals, min_seconds).selectExpr(
        "struct(*) AS silence",
        "stack(2, silent_from, 1, silent_until, -1) AS (received_at, side)",
    )
    timeline = arrivals.selectExpr("received_at", "0 AS side", "n").unionByName(
        gap_bounds, allowMissingColumns=True
    )
    return (
        with_running_aggregates(
            timeline, [], ["received_at", "side"], arrived=sum_before("n")
        )
        .filter("side != 0")
        .groupBy("silence")
        .agg((F.max("arrived") - F.min("arrived")).alias("rows_elsewhere"))
        .select("silence.*", "rows_elsewhere")
    )


def _find_arrival_gaps(arrivals: DataFrame, min_seconds: int) -> DataFrame:
    # A qualifying gap cannot fit inside a slot, so the window needs one row per collector and slot.
    by_slot = Window.partitionBy("collector").orderBy("slot")
    return (
        arrivals.groupBy(
            "collector", to_time_slot("received_at", min_seconds).alias("slot")
        )
        .agg(
            F.min("received_at").alias("silent_until"),
            min_by("n", "received_at").alias("backlog_rows"),
            F.max("received_at").alias("last_at"),
        )
        .withColumn("silent_from", lag("last_at").over(by_slot))
        .filter(col("silent_until") > add_seconds("silent_from", min_seconds))
        .select("collector", "silent_from", "silent_until", "backlog_rows")
    )
