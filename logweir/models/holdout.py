"""Time-based train/test split for evaluating models on an unseen day of logs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from logweir.functions.times import DAY, to_time_slot


class Holdout(NamedTuple):
    """Training rows from before the last UTC day, and held-out rows from that day."""

    training: DataFrame
    held_out: DataFrame


def hold_out_last_day(log: DataFrame) -> Holdout:
    """Hold out the last UTC day for testing, dropping rows with a null timestamp.

    Both splits are empty if there is no earlier day to train on.
    """
    day = to_time_slot("ts", DAY)
    first_day, last_day = log.agg(F.min(day), F.max(day)).first()
    if first_day == last_day:
        return Holdout(log.limit(0), log.limit(0))
    is_training = col("ts") < timestamp_seconds(lit(last_day * DAY))
    return Holdout(log.filter(is_training), log.filter(~is_training))
