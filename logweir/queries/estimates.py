"""Queries with approximate results, based on sketches or trained models."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.statuses import is_server_error
from logweir.functions.validation import is_valid_status, is_valid_response_time
from logweir.jobs.publishing import publish_client_sketches
from logweir.models.client_segments import segment_clients
from logweir.models.holdout import hold_out_last_day
from logweir.models.path_templates import traffic_by_template
from logweir.models.response_time import ResponseTimeModel
from logweir.models.server_errors import ServerErrorModel
from logweir.models.traffic_forecast import compare_forecast
from logweir.models.window_anomalies import score_windows
from logweir.plans import estimates
from logweir.sources.tables import read_table
from logweir.sources.workspace import new_folder


def approx_unique_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct clients per hour, per day and overall from persisted hourly sketches."""
    log = read_table(spark, tables, "access_log")
    return estimates.clients_by_period(
        publish_client_sketches(log, new_folder(spark, "sketches"))
    )


def approx_rolling_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct clients per shard over a 24-hour window that slides hourly."""
    log = read_table(spark, tables, "access_log")
    return estimates.rolling_clients(log, read_table(spark, tables, "path_shards"))


def approx_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail response times per day and status class."""
    return estimates.latency_percentiles(read_table(spark, tables, "access_log"))


def approx_frequent_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate which paths account for at least 1% of a day's requests."""
    return estimates.frequent_paths(read_table(spark, tables, "access_log"))


def response_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model on prior days, save it, and predict the last day's response times."""
    split = hold_out_last_day(
        read_table(spark, tables, "access_log").filter(is_valid_response_time())
    )
    model = ResponseTimeModel.fit(split.training).save(
        new_folder(spark, "response-time")
    )
    return model.predict(split.held_out).select(
        "entry_id", "response_time", "predicted_rt"
    )


def server_error_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model on prior days, save it, and predict the last day's server error probabilities."""
    log = read_table(spark, tables, "access_log").filter(is_valid_status())
    split = hold_out_last_day(log)
    model = ServerErrorModel.fit(split.training).save(
        new_folder(spark, "server-errors")
    )
    scored = model.predict(split.held_out, traffic=log)
    return scored.select(
        "entry_id", is_server_error().alias("is_error"), "error_probability"
    )


def traffic_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the last day's 15-minute request counts with a forecast based on prior days."""
    split = hold_out_last_day(read_table(spark, tables, "access_log"))
    return compare_forecast(split.training, split.held_out)


def client_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Group clients into five segments to separate visitors from crawlers, monitors and scanners."""
    return segment_clients(read_table(spark, tables, "access_log"))


def window_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each reported window for anomalies in traffic, latency and status distribution."""
    return score_windows(read_table(spark, tables, "window_reports"))


def path_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate traffic per endpoint, using route templates inferred from the raw paths."""
    return traffic_by_template(read_table(spark, tables, "access_log"))
