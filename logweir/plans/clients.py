"""Client traffic analyses: addresses, networks, user agents, request rates and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    max_by,
    min_by,
    row_number,
    substring_index,
    when,
)

from logweir.functions.addresses import mask_address
from logweir.functions.paths import lenient_path
from logweir.functions.statuses import is_client_error, is_error, is_server_error
from logweir.functions.times import MINUTE, add_seconds, to_time_slot, time_id_sort_key
from logweir.functions.validation import mean_valid_response_time
from logweir.operators.joins import skew_join
from logweir.operators.ordered import with_running_aggregates, sum_before
from logweir.operators.ranking import most_frequent
from logweir.sources.workspace import checkpoint


def filter_client_requests(log: DataFrame) -> DataFrame:
    """Keep rows that have both a client address and a request timestamp."""
    return log.filter("remote_addr IS NOT NULL AND ts IS NOT NULL")


def network_traffic(log: DataFrame) -> DataFrame:
    """Aggregate requests, clients, errors and mean response time per masked client network."""
    return log.groupBy(mask_address().alias("network")).agg(
        count("*").alias("request_count"),
        count_distinct("remote_addr").alias("unique_ips"),
        count_if(is_client_error()).alias("client_errors"),
        count_if(is_server_error()).alias("server_errors"),
        mean_valid_response_time().alias("avg_response_time"),
    )


def user_agent_traffic(log: DataFrame) -> DataFrame:
    """Aggregate traffic per unversioned product: the user agent up to its first slash or space."""
    product = substring_index(substring_index("user_agent", "/", 1), " ", 1)
    return log.groupBy(product.alias("product")).agg(
        count("*").alias("request_count"),
        count_distinct("user_agent").alias("agent_count"),
        count_distinct("remote_addr").alias("unique_ips"),
        (count_if(is_error()) / count("*")).alias("error_share"),
    )


def top_clients(log: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the busiest addresses with their traffic share, distinct paths and errors.

    The `top_n` addresses are found first and broadcast, so only their paths are shuffled.
    """
    client_rows = log.filter(isnotnull("remote_addr"))
    order = [desc("request_count"), "remote_addr"]
    request_count = count("*").alias("request_count")
    # The rollup adds a grand total row, which sorts first.
    top_addrs = checkpoint(
        client_rows.rollup("remote_addr")
        .agg(request_count)
        .orderBy(*order)
        .limit(top_n + 1)
    )
    total = top_addrs.agg(F.max("request_count")).scalar()
    return (
        client_rows.join(broadcast(top_addrs), "remote_addr", "left_semi")
        .groupBy("remote_addr")
        .agg(
            request_count,
            count_distinct(lenient_path()).alias("unique_paths"),
            count_if(is_client_error()).alias("client_errors"),
            count_if(is_server_error()).alias("server_errors"),
        )
        .select(
            row_number().over(Window.orderBy(*order)).alias("client_rank"),
            "remote_addr",
            "request_count",
            (col("request_count") / total).alias("traffic_share"),
            "unique_paths",
            "client_errors",
            "server_errors",
        )
    )


def client_peak_rate(log: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Find each client's peak request count in a sliding window, and when it was first reached.

    A request increments its client's rate and decrements it again `seconds` later; the rate is
    the running sum of these deltas.
    """
    ts_counts = filter_client_requests(log).groupBy("remote_addr", "ts").count()
    deltas = ts_counts.withColumn("expiry", add_seconds("ts", seconds)).selectExpr(
        "remote_addr", "stack(2, ts, count, expiry, -count) AS (moment, change)"
    )
    return (
        with_running_aggregates(
            deltas, ["remote_addr"], ["moment", "change"], earlier=sum_before("change")
        )
        .filter("change > 0")
        .withColumn("rate", col("earlier") + col("change"))
        .groupBy("remote_addr")
        .agg(
            F.sum("change").alias("request_count"),
            F.max("rate").alias("peak_rate"),
            most_frequent("moment", "rate").alias("peak_at"),
        )
    )


def client_sessions(log: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each client's requests, splitting on gaps longer than `gap_seconds`.

    Time is bucketed into slots of `gap_seconds`. A client's requests in one slot always share a
    session, so sessions are derived from one row per client and slot, regardless of request volume.
    The join back uses one row per distinct path in a slot, and rows of the busiest slots are joined
    without a shuffle.
    """
    requests = filter_client_requests(log).withColumn(
        "slot", to_time_slot("ts", gap_seconds)
    )
    sort_key = time_id_sort_key("ts", "entry_id")
    path_stats = requests.groupBy(
        "remote_addr", "slot", lenient_path().alias("path")
    ).agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.max("ts").alias("last_ts"),
    )
    session_starts = checkpoint(_find_session_starts(requests, gap_seconds))
    return (
        skew_join(
            checkpoint(path_stats), session_starts, ["remote_addr", "slot"], "load"
        )
        .groupBy("remote_addr", "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            F.sum("requests").alias("request_count"),
            F.sum("errors").alias("error_count"),
            count_distinct("path").alias("unique_paths"),
            min_by("path", "first").alias("first_path"),
            max_by("path", "last").alias("last_path"),
        )
    )


def _find_session_starts(requests: DataFrame, gap_seconds: int) -> DataFrame:
    by_slot = Window.partitionBy("remote_addr").orderBy("slot")
    same_session = col("first_ts") <= add_seconds(
        lag("last_ts").over(by_slot), gap_seconds
    )
    return (
        requests.groupBy("remote_addr", "slot")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("load"),
        )
        .withColumn("opened_at", when(same_session, None).otherwise(col("first_ts")))
        .withColumn("session_start", F.max("opened_at").over(by_slot))
        .select("remote_addr", "slot", "load", "session_start")
    )
