"""Count by several independent columns in a single pass and a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when


def split_facets(
    df: DataFrame, keys: Sequence[str], *facets: Sequence[str]
) -> DataFrame:
    """Emit each row once per facet, keeping the keys and that facet's columns and nulling the rest.

    Unlike grouping sets, this works on watermarked streams and omits the measures that a facet
    does not need.
    """
    facet_id = col("_facet")
    return df.withColumn("_facet", explode(lit(list(range(len(facets)))))).select(
        *keys,
        *[
            when(facet_id == index, col(name)).alias(name)
            for index, facet_cols in enumerate(facets)
            for name in facet_cols
        ],
    )
