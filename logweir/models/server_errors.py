"""Predict the probability that a request results in a server error."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    lit,
    log1p,
    percentile_approx,
)

from logweir.functions.paths import lenient_path, normalize_route
from logweir.functions.statuses import is_server_error
from logweir.functions.times import MINUTE, to_time_slot
from logweir.operators.joins import left_join_lookup
from logweir.operators.ordered import with_trailing_sums
from logweir.sources.tables import read_parquet, save_parquet
from logweir.sources.workspace import checkpoint

_ROUTE_COLUMNS = {
    "route": "string",
    "route_requests": "double",
    "route_errors": "double",
}

# Lookback in minutes -> prior weight, in requests, for smoothing its rate toward the base rate.
_LOOK_BACKS = {1: 20, 5: 50, 30: 200}
_ROUTE_PRIOR = 200

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ServerErrorModel:
    """Logistic regression on recent and per-route error rates.

    Errors cluster in incidents, so recent rates are the strongest predictors. Requests with the
    same minute and route share all features, so the model is fitted on aggregated counts.
    """

    routes: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, log_df: DataFrame, heaviest_minute: float | None = 20) -> Self:
        """Fit the model on rows that have a timestamp and a status.

        To keep a traffic spike from dominating the fit, each minute's weight is capped at
        `heaviest_minute` times the median, in the regression and in the route and base rates.
        Rows are downweighted rather than dropped. Pass None to weight all rows equally.
        """
        counts = checkpoint(
            _count_requests_and_errors(
                _with_minute_and_route(log_df), "minute", "route"
            )
        )
        lookback_counts = checkpoint(_compute_lookback_counts(counts))
        route_minutes = left_join_lookup(counts, lookback_counts, ["minute"])
        if heaviest_minute is not None:
            route_minutes = _downweight_traffic_spikes(
                route_minutes, lookback_counts, heaviest_minute
            )
        routes = checkpoint(
            route_minutes.groupBy("route")
            .sum("requests", "errors")
            .toDF(*_ROUTE_COLUMNS)
        )
        # Exclude each row's own outcomes from its route's rate to avoid target leakage.
        leave_one_out_df = (
            left_join_lookup(route_minutes, routes, ["route"])
            .withColumn("route_requests", col("route_requests") - col("requests"))
            .withColumn("route_errors", col("route_errors") - col("errors"))
        )
        labeled_df = leave_one_out_df.withColumn(
            "features", _build_features(_base_rate(routes))
        ).selectExpr(
            "features", "stack(2, 1D, errors, 0D, requests - errors) AS (label, weight)"
        )
        training_df = labeled_df.filter("weight > 0").unionByName(
            _laplace_prior_rows(log_df.sparkSession)
        )
        regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
        return cls(routes, regression.fit(checkpoint(training_df)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model from `model_dir`."""
        routes = read_parquet(spark, f"{model_dir}/routes", _ROUTE_COLUMNS)
        return cls(routes, LogisticRegressionModel.load(f"{model_dir}/regression"))

    def save(self, model_dir: str) -> Self:
        """Save the model and return it."""
        save_parquet(self.routes, f"{model_dir}/routes")
        self.regression.write().overwrite().save(f"{model_dir}/regression")
        return self

    def predict(self, requests: DataFrame, traffic: DataFrame) -> DataFrame:
        """Add `error_probability`, using only `traffic` from before each request's minute."""
        keyed_df = _with_minute_and_route(requests)
        target_minutes = keyed_df.selectExpr("minute", "0L AS requests", "0L AS errors")
        lookback_counts = _compute_lookback_counts(
            _count_requests_and_errors(
                _with_minute_and_route(traffic), "minute"
            ).unionByName(target_minutes)
        )
        features_df = (
            left_join_lookup(
                left_join_lookup(keyed_df, checkpoint(lookback_counts), ["minute"]),
                self.routes,
                ["route"],
            )
            .fillna(0, ["route_requests", "route_errors"])
            .withColumn("features", _build_features(_base_rate(self.routes)))
        )
        probability = vector_to_array(col("probability"))[1]
        bounded_probability = (
            _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * probability
        )
        scored_df = self.regression.transform(features_df)
        return scored_df.select(
            *requests.columns, bounded_probability.alias("error_probability")
        )


def _with_minute_and_route(log_df: DataFrame) -> DataFrame:
    return log_df.withColumns(
        {"minute": to_time_slot("ts", MINUTE), "route": normalize_route(lenient_path())}
    )


def _count_requests_and_errors(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("requests"), count_if(is_server_error()).alias("errors")
    )


def _compute_lookback_counts(counts: DataFrame) -> DataFrame:
    """Return each minute's `load` and the request and error counts in each lookback before it."""
    count_cols = ("requests", "errors")
    minute_counts = (
        counts.groupBy("minute").sum(*count_cols).toDF("minute", *count_cols)
    )
    sums = {
        f"{name}_{lookback}": (name, lookback + 1)
        for name in count_cols
        for lookback in _LOOK_BACKS
    }
    lookback_cols = [
        (col(sum_col) - col(name)).alias(sum_col) for sum_col, (name, _) in sums.items()
    ]
    load = col("requests").alias("load")
    return with_trailing_sums(minute_counts, "minute", **sums).select(
        "minute", load, *lookback_cols
    )


def _downweight_traffic_spikes(
    route_minutes: DataFrame, minute_counts: DataFrame, heaviest_minute: float
) -> DataFrame:
    median_load = minute_counts.agg(percentile_approx("load", 0.5)).first()[0] or 1
    scale = least(lit(1.0), heaviest_minute * median_load / col("load"))
    return route_minutes.withColumns(
        {name: col(name) * scale for name in ("requests", "errors")}
    )


def _base_rate(routes: DataFrame) -> float:
    requests, errors = (
        routes.groupBy().sum("route_requests", "route_errors").fillna(0).first()
    )
    return (errors + 1) / (requests + 2)


def _build_features(base_rate: float) -> Column:
    """Encode each smoothed rate as a log odds ratio to the base rate, so 0 is neutral."""

    def log_odds_ratio(requests_col: str, errors_col: str, prior_weight: int) -> Column:
        error_ratio = col(errors_col) / (prior_weight * base_rate)
        success_ratio = (col(requests_col) - col(errors_col)) / (
            prior_weight * (1 - base_rate)
        )
        return log1p(error_ratio) - log1p(success_ratio)

    lookback_features = [
        log_odds_ratio(f"requests_{n}", f"errors_{n}", prior_weight)
        for n, prior_weight in _LOOK_BACKS.items()
    ]
    route_feature = log_odds_ratio("route_requests", "route_errors", _ROUTE_PRIOR)
    return array_to_vector(array(*lookback_features, route_feature))


def _laplace_prior_rows(spark: SparkSession) -> DataFrame:
    """Return one error row and one success row to keep the fit finite on error-free data."""
    zero_features = array_to_vector(lit([0.0] * (len(_LOOK_BACKS) + 1)))
    labeled_df = spark.sql("SELECT explode(array(0D, 1D)) AS label, 1L AS weight")
    return labeled_df.withColumn("features", zero_features)
