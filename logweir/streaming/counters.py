"""Running totals of the record stream per path, per client and per shard. State never expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, struct

from logweir.functions.paths import lenient_path
from logweir.functions.statuses import is_failing, is_server_error
from logweir.functions.times import MINUTE
from logweir.plans.clients import filter_client_requests
from logweir.plans.shards import with_shard
from logweir.plans.windows import window_start
from logweir.sources.batch_tables import MergeTable, SnapshotTable, merge_by_max
from logweir.streaming.runtime import Sinks, StreamJob, foreach_batch_sink


class PathCounter(StreamJob):
    """Maintains `counts`: the cumulative request count and first/last seen times per path."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {
            "path": "string",
            "request_count": "bigint",
            "first_seen": "timestamp",
            "last_seen": "timestamp",
        }
        merge_fn = merge_by_max(["path"], "request_count")
        self.counts = MergeTable(spark, f"{output}/counts", schema, merge_fn)

    def result(self) -> DataFrame:
        """Return the counters, one row per path."""
        return self.counts.read()

    def sinks(self, stream_df: DataFrame) -> Sinks:
        counts_df = stream_df.groupBy(lenient_path().alias("path")).agg(
            count("*").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        return {"counts": foreach_batch_sink(counts_df, self.counts.write)}


class ClientRegistry(StreamJob):
    """Maintains `clients`: each client's request count and latest request by event time."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {
            "remote_addr": "string",
            "request_count": "bigint",
            "first_ts": "timestamp",
            "last_ts": "timestamp",
            "last_request": "string",
            "last_status": "int",
            "last_user_agent": "string",
        }
        merge_fn = merge_by_max(["remote_addr"], "request_count")
        self.clients = MergeTable(spark, f"{output}/clients", schema, merge_fn)

    def result(self) -> DataFrame:
        """Return the current row for each client."""
        return self.clients.read()

    def sinks(self, stream_df: DataFrame) -> Sinks:
        latest_request = F.max(
            struct("ts", "entry_id", "request", "status", "user_agent")
        )
        output_fields = ("ts", "request", "status", "user_agent")
        clients_df = (
            filter_client_requests(stream_df)
            .groupBy("remote_addr")
            .agg(
                count("*").alias("request_count"),
                F.min("ts").alias("first_ts"),
                *[
                    latest_request[field].alias(f"last_{field}")
                    for field in output_fields
                ],
            )
        )
        return {"clients": foreach_batch_sink(clients_df, self.clients.write)}


class ShardAlerts(StreamJob):
    """Maintains `alerts`: the windows in which a shard has a high server error rate.

    Late records count toward their event-time window, so they can raise or clear an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        shards: DataFrame,
        window_seconds: int = 5 * MINUTE,
        min_requests: int = 10,
        min_share: float = 0.1,
    ):
        super().__init__(spark, output)
        self.shards = shards
        self.window_seconds = window_seconds
        self._is_alert = is_failing(
            "request_count", "server_errors", min_requests, min_share
        )
        schema = {
            "window_start": "timestamp",
            "shard_id": "string",
            "worker_id": "string",
            "request_count": "bigint",
            "server_errors": "bigint",
        }
        self.alerts = SnapshotTable(spark, f"{output}/alerts", schema)

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()

    def sinks(self, stream_df: DataFrame) -> Sinks:
        counts_df = (
            with_shard(stream_df.filter(isnotnull("ts")), self.shards)
            .groupBy(window_start(self.window_seconds), "shard_id")
            .agg(
                count("*").alias("request_count"),
                count_if(is_server_error()).alias("server_errors"),
            )
        )
        return {"alerts": foreach_batch_sink(counts_df, self._refresh)}

    def _refresh(self, updates_df: DataFrame, batch_id: int) -> None:
        combined_df = updates_df.unionByName(
            self.alerts.read(before=batch_id).drop("worker_id")
        )
        current_df = merge_by_max(["window_start", "shard_id"], "request_count")(
            combined_df
        )
        workers_df = self.shards.select("shard_id", "worker_id")
        self.alerts.write(
            current_df.filter(self._is_alert).join(workers_df, "shard_id", "left"),
            batch_id,
        )
