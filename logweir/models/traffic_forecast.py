"""Forecast a day's request counts in 15-minute slots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
)

from logweir.functions.times import DAY, MINUTE, to_time_slot, slot_start

SLOT_SECONDS = 15 * MINUTE
_SLOTS = DAY // SLOT_SECONDS

# The daily baseline is a rolling median over this many slots on either side.
_SMOOTHING_RADIUS = 2

# Exponential decay factor: the weight of each day relative to the next.
_DECAY = 0.3


def requests_per_slot(log_df: DataFrame) -> DataFrame:
    """Count `requests` per `slot` for each `day` with traffic, filling empty slots with 0."""
    counts = (
        log_df.filter(isnotnull("ts"))
        .groupBy(
            to_time_slot("ts", DAY).alias("day"),
            pmod(to_time_slot("ts", SLOT_SECONDS), lit(_SLOTS)).alias("slot"),
        )
        .count()
    )
    return (
        counts.groupBy("day")
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("counts"))
        .withColumn("slot", explode(sequence(lit(0), lit(_SLOTS - 1))))
        .select("day", "slot", expr("nvl(counts[slot], 0)").alias("requests"))
    )


def forecast_next_day(history_df: DataFrame) -> DataFrame:
    """Return `predicted_requests` for each `slot` of the day following the history.

    Each past day is decomposed into a smooth baseline and residuals. The forecast is the
    recency-weighted mean of the baselines plus the median residual, so it includes spikes that
    recur at the same time on most days and ignores one-off spikes.
    """
    smoothing_window = (
        Window.partitionBy("day")
        .orderBy("slot")
        .rowsBetween(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS)
    )
    sorted_counts = sort_array(collect_list("requests").over(smoothing_window))
    age_days = F.max("day").over(Window.partitionBy("slot")) - col("day")
    prediction = expr("sum(weight * wave) / sum(weight) + median(requests - wave)")
    return (
        requests_per_slot(history_df)
        .withColumn("nearby", sorted_counts)
        .withColumns(
            {
                "wave": expr("nearby[size(nearby) div 2]"),
                "weight": F.pow(_DECAY, age_days),
            }
        )
        .groupBy("slot")
        .agg(greatest(prediction, lit(0.0)).alias("predicted_requests"))
    )


def compare_forecast(history_df: DataFrame, next_day_df: DataFrame) -> DataFrame:
    """Return actual and predicted request counts for each slot of the next day."""
    return (
        requests_per_slot(next_day_df)
        .join(forecast_next_day(history_df), "slot")
        .select(
            slot_start(col("day") * _SLOTS + col("slot"), SLOT_SECONDS).alias(
                "slot_start"
            ),
            col("requests").alias("actual_requests"),
            "predicted_requests",
        )
    )
