"""Record validation, IP address masking and data quality reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from logweir.functions.addresses import (
    has_address_shape,
    has_valid_octets,
    mask_address,
)
from logweir.functions.paths import (
    is_valid_path,
    lenient_path,
    strict_path,
    strip_query_string,
)
from logweir.functions.times import HOUR, floor_time, time_id_sort_key
from logweir.functions.validation import is_valid_record, rule_checks, validation_errors
from logweir.schemas import ARRIVAL_ORDER, RECORD_KEY


def split_valid(
    log: DataFrame, strict_octets: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the log into valid and rejected rows, adding an `errors` column to the latter."""
    is_valid = is_valid_record(strict_octets)
    rejected = log.filter(~is_valid).withColumn(
        "errors", validation_errors(strict_octets)
    )
    return log.filter(is_valid), rejected


def anonymize(log: DataFrame) -> DataFrame:
    """Replace `remote_addr` with `masked_addr`, which identifies only the client's network."""
    masked = log.withColumn("remote_addr", mask_address())
    return masked.withColumnRenamed("remote_addr", "masked_addr")


def validation_report(log: DataFrame, strict_octets: bool = False) -> DataFrame:
    """Report each rule's failure count, failure rate and number of rows failing only that rule."""
    failure_flags = {rule: ~check for rule, check in rule_checks(strict_octets).items()}
    flagged = log.select(
        *[flag.cast("int").alias(rule) for rule, flag in failure_flags.items()]
    )
    failure_count = sum(map(col, failure_flags))
    rule_stats = [
        struct(
            lit(rule).alias("error_kind"),
            count_if(col(rule) == 1).alias("failed_rows"),
            count_if((col(rule) == 1) & (failure_count == 1)).alias("sole_failures"),
            avg(rule).alias("failed_share"),
        )
        for rule in failure_flags
    ]
    return flagged.agg(array(*rule_stats).alias("lines")).select(inline("lines"))


def address_checks(log: DataFrame) -> DataFrame:
    """Return the request count and the format and octet check results for each address."""
    return (
        log.groupBy("remote_addr")
        .agg(count("*").alias("request_count"))
        .withColumns({"shape_ok": has_address_shape(), "octets_ok": has_valid_octets()})
    )


def rejected_paths(log: DataFrame) -> DataFrame:
    """Summarize invalid paths, flagging those that would be valid without the query string."""
    return (
        log.select(strict_path().alias("path"), "remote_addr")
        .filter(~is_valid_path("path"))
        .groupBy("path")
        .agg(
            count("*").alias("request_count"),
            count_distinct("remote_addr").alias("unique_ips"),
        )
        .withColumn("valid_without_query", is_valid_path(strip_query_string("path")))
    )


def path_rule_disagreements(log: DataFrame) -> DataFrame:
    """Return the distinct requests for which strict and lenient parsing yield different paths."""
    return (
        log.withColumns({"strict_path": strict_path(), "lenient_path": lenient_path()})
        .filter("strict_path != lenient_path")
        .groupBy("request", "strict_path", "lenient_path")
        .agg(count("*").alias("request_count"))
    )


def collector_quality_by_hour(log: DataFrame) -> DataFrame:
    """Count null timestamps, duplicates and invalid rows per collector and arrival hour.

    Every row after the first arrival of a record key is a duplicate, so duplicates are counted as
    total rows minus first arrivals. This takes an aggregation per key instead of a ranking window.
    """
    hour = floor_time("received_at", HOUR).alias("hour_start")
    # Hash the collector, since a string in the aggregation buffer forces a sort-based aggregate.
    collector_hash = xxhash64("collector")
    received_counts = log.groupBy("collector", hour).agg(
        collector_hash.alias("sender"),
        count("*").alias("row_count"),
        count_if(isnull("ts")).alias("untimed_rows"),
        count_if(~is_valid_record()).alias("invalid_rows"),
    )
    deduped_counts = (
        log.groupBy(*RECORD_KEY)
        .agg(
            min_by(collector_hash, time_id_sort_key(*ARRIVAL_ORDER)).alias("sender"),
            F.min("received_at").alias("received_at"),
        )
        .groupBy("sender", hour)
        .agg(count("*").alias("originals"))
    )
    return received_counts.join(
        deduped_counts, ["sender", "hour_start"], "left"
    ).selectExpr(
        "collector",
        "hour_start",
        "row_count",
        "untimed_rows",
        "row_count - nvl(originals, 0) AS repeated_rows",
        "invalid_rows",
    )
