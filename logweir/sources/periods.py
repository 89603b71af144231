"""Partition pruning and predicate pushdown for the time periods that a batch affects.

A table with a `period` column (the period's start in epoch seconds) is partitioned by `day` and
sorted by period. A scan then prunes all other days, and uses Parquet statistics to skip most other
periods within the matching days. This scales from a single period to millions.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    unix_seconds,
)

from logweir.functions.numbers import floor_div
from logweir.functions.times import DAY, HOUR, floor_time

PERIOD_COLUMN = "period"

# Parquet checks every range against every page, so adjacent spans are merged to fit this limit.
_MAX_PUSHDOWN_RANGES = 32
_MAX_BROADCAST_PERIODS = 1_000_000


def period_of(time_col: str, period_seconds: int, origin: int = 0) -> Column:
    """Return the start of a timestamp's period in epoch seconds, or null for a null timestamp."""
    return unix_seconds(floor_time(time_col, period_seconds, origin)).alias(
        PERIOD_COLUMN
    )


def with_day_partition(df: DataFrame) -> DataFrame:
    """Add the `day` partition column and sort within partitions by day and period."""
    return df.withColumn(
        "day", floor_div(col(PERIOD_COLUMN), DAY)
    ).sortWithinPartitions("day", PERIOD_COLUMN)


def periods_after(epoch_seconds: int) -> Column:
    """Build a predicate matching stored rows whose period starts after `epoch_seconds`."""
    return (col("day") >= epoch_seconds // DAY) & (col(PERIOD_COLUMN) > epoch_seconds)


@dataclass(frozen=True)
class Periods:
    """The periods, each `seconds` long, present in stored or cached `rows`.

    Only `spans` is collected to the driver: the first and last period of each non-empty hour.
    """

    rows: DataFrame
    seconds: int
    spans: list[tuple[int, int]]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, period_seconds: int) -> Self:
        """Build an instance from the DataFrame's `period` column, collecting its hourly bounds."""
        hour = floor_div(col(PERIOD_COLUMN), HOUR)
        hourly_bounds = [
            row[1:]
            for row in df.groupBy(hour)
            .agg(F.min(PERIOD_COLUMN), F.max(PERIOD_COLUMN))
            .collect()
        ]
        spans = sorted(span for span in hourly_bounds if None not in span)
        return cls(
            df.select(PERIOD_COLUMN).distinct(),
            period_seconds,
            spans,
            len(spans) < len(hourly_bounds),
        )

    def widened(self, num_before: int, num_after: int) -> Self:
        """Return these periods plus the `num_before` preceding and `num_after` following each."""
        lookback = num_before * self.seconds
        lookahead = num_after * self.seconds
        period = col(PERIOD_COLUMN)
        expanded = explode(
            sequence(period - lookback, period + lookahead, lit(self.seconds))
        )
        spans = [(first - lookback, last + lookahead) for first, last in self.spans]
        return type(self)(
            self.rows.select(expanded.alias(PERIOD_COLUMN)), self.seconds, spans, False
        )

    def nearby(self) -> Column:
        """Build a pushdown predicate on stored rows that matches a superset of these periods."""
        days = {
            day
            for first, last in self.spans
            for day in range(first // DAY, last // DAY + 1)
        }
        day_filters = [f"day IN ({', '.join(map(str, sorted(days)))})"] if days else []
        range_filters = [
            f"{PERIOD_COLUMN} BETWEEN {first} AND {last}"
            for first, last in self._ranges()
        ]
        if self.has_null:
            day_filters.append("day IS NULL")
            range_filters.append(f"{PERIOD_COLUMN} IS NULL")
        return expr(" OR ".join(day_filters) or "false") & expr(
            " OR ".join(range_filters) or "false"
        )

    def exactly(self) -> DataFrame:
        """Return the periods as a semi-join's right side, broadcast if the spans fit the limit."""
        max_periods = sum(
            (last - first) // self.seconds + 1 for first, last in self.spans
        )
        return (
            broadcast(self.rows.distinct())
            if max_periods <= _MAX_BROADCAST_PERIODS
            else self.rows
        )

    def _ranges(self) -> list[tuple[int, int]]:
        """Merge the spans into at most `_MAX_PUSHDOWN_RANGES` ranges, split at the widest gaps."""
        spans = self.spans
        indices_by_gap = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )
        split_indices = sorted(indices_by_gap[: _MAX_PUSHDOWN_RANGES - 1])
        index_ranges = (
            zip([0, *split_indices], [*split_indices, len(spans)]) if spans else ()
        )
        return [(spans[start][0], spans[end - 1][1]) for start, end in index_ranges]
