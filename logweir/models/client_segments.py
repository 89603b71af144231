"""Clustering of clients into behavioural segments, such as visitors, crawlers and scanners."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    stddev_pop,
    struct,
    transform,
)

from logweir.functions.paths import lenient_path
from logweir.functions.statuses import is_error
from logweir.sources.workspace import cached, checkpoint

Centres = Sequence[Sequence[float]]

_DIMENSIONS = 3
_SEED = 1

# Clustering has converged once at most this fraction of clients would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def segment_clients(log: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each client's request count, distinct path count, error rate and k-means `segment`.

    The counts are log-transformed, and all three features are standardized. Segments are numbered
    from least to most active, and none is empty if there are enough distinct feature vectors.
    """
    clients = checkpoint(
        log.filter(isnotnull("remote_addr"))
        .groupBy("remote_addr")
        .agg(
            count("*").alias("request_count"),
            count_distinct(lenient_path()).alias("unique_paths"),
            (count_if(is_error()) / count("*")).alias("error_share"),
        )
    )
    client_features = clients.withColumn("point", _standardized_point(clients))
    # Many clients have identical feature vectors, so cluster distinct points weighted by count.
    with cached(
        client_features.groupBy("point").agg(count("*").alias("weight"))
    ) as points:
        centres = [row.point for row in points.take(num_segments + 1)]
        if len(centres) > num_segments:
            kmeans = KMeans(weightCol="weight", k=num_segments, tol=0.01, seed=_SEED)
            model = kmeans.fit(
                points.withColumn("features", array_to_vector(col("point")))
            )
            centres = refine_centres(points, model.clusterCenters(), num_segments)
    segment = _nearest_centre(sorted(centres))["segment"] if centres else lit(0)
    return client_features.withColumn("segment", segment).drop("point")


def refine_centres(
    points: DataFrame, centres: Centres, num_segments: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until no cluster is empty and the weighted assignments converge.

    MLlib guarantees neither. An empty cluster is reinitialized at the point farthest from its
    nearest centre. Every iteration reduces the sum of squared distances, so the loop terminates.
    """
    centres = np.asarray(centres).tolist()
    weight = col("weight")
    mean_exprs = [
        F.sum(col("point")[axis] * weight) / F.sum(weight)
        for axis in range(_DIMENSIONS)
    ]
    while True:
        assigned = points.withColumn("segment", _nearest_centre(centres)["segment"])
        segment_means = assigned.groupBy("segment").agg(array(*mean_exprs)).collect()
        new_centres = [centre for _, centre in sorted(segment_means)]
        if len(new_centres) < num_segments:
            farthest_point = points.agg(
                max_by("point", _nearest_centre(new_centres)["distance"])
            ).first()[0]
            centres = [*new_centres, farthest_point]
            continue
        is_reassigned = (
            _nearest_centre(new_centres)["segment"] != col("segment")
        ).cast("int")
        if (
            assigned.agg(F.sum(is_reassigned * weight) / F.sum(weight)).first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return centres
        centres = new_centres


def _standardized_point(clients: DataFrame) -> Column:
    features = [F.log("request_count"), F.log("unique_paths"), col("error_share")]
    stats = clients.agg(*[struct(avg(x), stddev_pop(x)) for x in features]).first()
    return array(
        *[
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats, strict=True)
        ]
    )


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared `distance` and `segment` of the centre nearest to `point`."""

    def distance_to_centre(centre: Column, segment: Column) -> Column:
        deltas = [col("point")[axis] - centre[axis] for axis in range(_DIMENSIONS)]
        squared_distance = sum(delta * delta for delta in deltas)
        return struct(squared_distance.alias("distance"), segment.alias("segment"))

    return array_min(
        transform(lit([list(centre) for centre in centres]), distance_to_centre)
    )
