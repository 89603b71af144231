"""Streaming jobs that maintain the three summary tables for a live dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    unix_micros,
)

from logweir.functions.times import MICROS_PER_SECOND, MINUTE
from logweir.operators.facets import split_facets
from logweir.operators.ranking import most_frequent
from logweir.plans.arrivals import RATE_POINTS
from logweir.plans.snapshots import monitored_fields
from logweir.schemas import ARRIVAL_ORDER
from logweir.sources.batch_tables import MergeTable, SnapshotTable, merge_by_max
from logweir.sources.workspace import cached
from logweir.streaming.runtime import (
    Sinks,
    StreamJob,
    aggregate_with_new_flag,
    foreach_batch_sink,
)

TOP_PATHS_LIMIT = 10

_COUNTER_SCHEMA = {
    "count": "bigint",
    "first_arrival": "struct<received_at:timestamp,entry_id:bigint>",
}
_HEADLINE_SCHEMA = {
    "total_requests": "bigint",
    "requests_last_minute": "bigint",
    "rate_sum": "bigint",
    "top_status": "int",
    "top_status_count": "bigint",
    "unique_paths": "bigint",
    "top_paths": "array<struct<path:string,count:bigint>>",
}


class Dashboard(StreamJob):
    """Maintains `headline`, `statuses` and `top_paths`, breaking ties by earliest arrival.

    Counts for all paths are kept in the state store. They only increase, so each refresh computes
    the top ten from just the previous top ten and the paths updated in the batch.
    """

    default_interval = "2 seconds"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.headline = SnapshotTable(spark, f"{output}/headline", _HEADLINE_SCHEMA)
        self.statuses = SnapshotTable(
            spark, f"{output}/statuses", {"status": "int", **_COUNTER_SCHEMA}
        )
        self.top_paths = SnapshotTable(
            spark, f"{output}/top_paths", {"path": "string", **_COUNTER_SCHEMA}
        )
        self._latest = SnapshotTable(
            spark, f"{output}/latest", {"received_at": "timestamp"}
        )

    def result(self) -> DataFrame:
        """Return the single headline row, or no rows before the first record arrives."""
        return self.headline.read()

    def figures(self) -> DataFrame:
        return self.headline.read()

    def sinks(self, stream_df: DataFrame) -> Sinks:
        fields_df = stream_df.select(*ARRIVAL_ORDER, *monitored_fields())
        counts_df = aggregate_with_new_flag(
            split_facets(fields_df, ARRIVAL_ORDER, ["status"], ["path"]),
            ["status", "path"],
            count("*").alias("count"),
            F.min(struct(*ARRIVAL_ORDER)).alias("first_arrival"),
        )
        # Union the arrival times with the counts so that a single batch refreshes all metrics.
        updates_df = counts_df.unionByName(
            stream_df.select("received_at"), allowMissingColumns=True
        )
        return {"dashboard": foreach_batch_sink(updates_df, self._refresh)}

    def _refresh(self, updates_df: DataFrame, batch_id: int) -> None:
        def union_with_stored(table: SnapshotTable, key: str) -> DataFrame:
            table_updates_df = updates_df.filter(isnotnull(key)).select(*table.columns)
            return table_updates_df.unionByName(table.read(before=batch_id))

        with cached(updates_df):
            statuses_df = merge_by_max(["status"], "count")(
                union_with_stored(self.statuses, "status")
            )
            self.statuses.write(statuses_df, batch_id)
            paths_df = merge_by_max(["path"], "count")(
                union_with_stored(self.top_paths, "path")
            )
            ranked_df = paths_df.orderBy(desc("count"), "first_arrival")
            self.top_paths.write(ranked_df.limit(TOP_PATHS_LIMIT), batch_id)
            # Each of the last 100 rows needs up to 99 preceding rows to compute its rate.
            latest_df = union_with_stored(self._latest, "received_at").orderBy(
                desc("received_at")
            )
            self._latest.write(latest_df.limit(2 * RATE_POINTS - 1), batch_id)
            self.headline.write(self._headline(updates_df, batch_id), batch_id)
            self._keep_paths(updates_df.filter(isnotnull("path")), batch_id)

    def _keep_paths(self, updates_df: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to store the path counts updated in a batch."""

    def _headline(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        new_paths_df = updates_df.filter("is_new AND path IS NOT NULL").selectExpr(
            "1L AS unique_paths"
        )
        unique_paths_df = new_paths_df.union(
            self.headline.read(before=batch_id).select("unique_paths")
        )
        return (
            self.statuses.read_batch(batch_id)
            .agg(
                F.sum("count").alias("total_requests"),
                most_frequent("status", "count", tie="first_arrival").alias(
                    "top_status"
                ),
                F.max("count").alias("top_status_count"),
            )
            .filter("total_requests > 0")
            .withColumns(
                {
                    "rates": _compute_rates(self._latest.read_batch(batch_id)).scalar(),
                    "unique_paths": unique_paths_df.agg(F.sum("unique_paths")).scalar(),
                    "top_paths": _as_ranked_list(
                        self.top_paths.read_batch(batch_id)
                    ).scalar(),
                }
            )
            .select("*", "rates.*")
        )


class CountingDashboard(Dashboard):
    """A dashboard that also stores the counts for all paths in the `paths` table."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {"path": "string", "count": "bigint"}
        self.paths = MergeTable(
            spark, f"{output}/paths", schema, merge_by_max(["path"], "count")
        )

    def counters(self) -> DataFrame:
        """Return the `request_count` for each `label` in the `status` and `path` panels."""
        statuses_df, paths_df = (
            table.read().selectExpr(
                f"'{key}' AS panel", f"string({key}) AS label", "count"
            )
            for key, table in {"status": self.statuses, "path": self.paths}.items()
        )
        return statuses_df.union(paths_df).withColumnRenamed("count", "request_count")

    def _keep_paths(self, updates_df: DataFrame, batch_id: int) -> None:
        self.paths.write(updates_df, batch_id)


def _compute_rates(arrivals_df: DataFrame) -> DataFrame:
    """Compute the request rate at the latest arrival and the sum of the last `RATE_POINTS` rates."""
    window = Window.orderBy(unix_micros("received_at"))
    position = row_number().over(window)
    expired_count = count("*").over(
        window.rangeBetween(Window.unboundedPreceding, -MINUTE * MICROS_PER_SECOND)
    )
    rate = least(position - expired_count, lit(RATE_POINTS))
    metrics = struct(
        max_by("rate", "position").alias("requests_last_minute"),
        F.sum("rate").alias("rate_sum"),
    )
    rates_df = arrivals_df.select(position.alias("position"), rate.alias("rate"))
    return rates_df.orderBy(desc("position")).limit(RATE_POINTS).agg(metrics)


def _as_ranked_list(top_paths_df: DataFrame) -> DataFrame:
    sortable_item = expr(
        "struct(-count AS fewer, first_arrival, struct(path, count) AS item)"
    )
    return top_paths_df.agg(sort_array(collect_list(sortable_item))["item"])
