"""Predict the response time of a request."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from logweir.functions.paths import lenient_path, normalize_route
from logweir.operators import percentiles
from logweir.operators.facets import split_facets
from logweir.operators.joins import left_join_lookup
from logweir.plans.latency import filter_valid_latencies
from logweir.sources.tables import read_parquet, materialize_parquet

_MODEL_COLUMNS = {
    "path": "string",
    "route": "string",
    "requests": "bigint",
    "median_rt": "double",
}

# Prior weight of the route median, as an equivalent number of requests to the path.
_ROUTE_WEIGHT = 2


@dataclass(frozen=True)
class ResponseTimeModel:
    """Predict response times from path, route and global medians, which minimize absolute error.

    Each path median is shrunk toward its route median to stabilize estimates for rare paths.
    Unseen paths fall back to the route median, and unseen routes to the global median.
    """

    medians: DataFrame

    @classmethod
    def fit(cls, log_df: DataFrame) -> Self:
        """Fit the model on rows with a valid response time."""
        requests = filter_valid_latencies(log_df).withColumn(
            "route", normalize_route("path")
        )
        facets_df = split_facets(requests, ["response_time"], ["path"], ["route"], [])
        ranked_df = percentiles.rank_values(
            facets_df, ["path", "route"], "response_time"
        )
        return cls(
            ranked_df.groupBy("path", "route").agg(
                percentiles.row_count().alias("requests"),
                percentiles.median().alias("median_rt"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model from `model_dir`."""
        return cls(read_parquet(spark, f"{model_dir}/medians", _MODEL_COLUMNS))

    def save(self, model_dir: str) -> Self:
        """Save the model and return a materialized copy that predicts without refitting."""
        return type(self)(materialize_parquet(self.medians, f"{model_dir}/medians"))

    def predict(self, log_df: DataFrame) -> DataFrame:
        """Add `predicted_rt`, which depends only on the request."""
        paths = self.medians.selectExpr(
            "path", "requests", "median_rt AS of_path"
        ).dropna()
        routes = self.medians.selectExpr("route", "median_rt AS of_route").dropna()
        global_median = self.medians.filter("path IS NULL AND route IS NULL").select(
            "median_rt"
        )
        prior = coalesce("of_route", global_median.scalar())
        path_weight = col("requests") / (col("requests") + _ROUTE_WEIGHT)
        prediction = prior + coalesce(path_weight * (col("of_path") - prior), lit(0.0))
        keyed_df = log_df.withColumn("path", lenient_path()).withColumn(
            "route", normalize_route("path")
        )
        joined_df = left_join_lookup(
            left_join_lookup(keyed_df, paths, ["path"]), routes, ["route"]
        )
        return joined_df.select(*log_df.columns, prediction.alias("predicted_rt"))
