"""Validate a log, splitting it into masked valid rows and quarantined rows with their errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from logweir.functions.addresses import mask_address
from logweir.functions.validation import (
    ERROR_KINDS,
    has_error,
    is_valid_record,
    validation_errors,
)
from logweir.sources.tables import materialize_parquet, materialize_partitioned


@dataclass(frozen=True)
class QualityGateTables:
    """The materialized output tables of the quality gate."""

    valid: DataFrame
    quarantine: DataFrame
    error_counts: DataFrame

    def routing(self) -> DataFrame:
        """Return the destination table, errors and masked address for each `entry_id`."""
        passed = self.valid.selectExpr(
            "entry_id", "'valid' AS destination", "array() AS errors", "masked_addr"
        )
        rejected = self.quarantine.selectExpr(
            "entry_id", "'quarantine' AS destination", "errors", "masked_addr"
        )
        return passed.unionByName(rejected)


def run_quality_gate(
    log: DataFrame, output_dir: str, strict_octets: bool = False
) -> QualityGateTables:
    """Validate each row once and overwrite the `checked` and `error_counts` tables in `output_dir`.

    `checked` is partitioned into `destination=valid` and `destination=quarantine`. Only quarantined
    rows keep their raw address, since it may be the reason they failed validation.
    """
    is_invalid = ~col("passed")
    routed = log.withColumn("passed", is_valid_record(strict_octets)).withColumns(
        {
            "masked_addr": mask_address(),
            "remote_addr": when(is_invalid, col("remote_addr")),
            "errors": when(is_invalid, validation_errors(strict_octets)),
            "destination": when(is_invalid, "quarantine").otherwise("valid"),
        }
    )
    checked = materialize_partitioned(
        routed.drop("passed"), f"{output_dir}/checked", "destination"
    )
    valid = checked.filter("destination = 'valid'").drop(
        "destination", "remote_addr", "errors"
    )
    quarantine = checked.filter("destination = 'quarantine'").drop("destination")
    error_counts = materialize_parquet(
        _count_errors(quarantine), f"{output_dir}/error_counts"
    )
    return QualityGateTables(valid, quarantine, error_counts)


def _count_errors(quarantine: DataFrame) -> DataFrame:
    counts = quarantine.agg(
        *[count_if(has_error(kind)).alias(kind) for kind in ERROR_KINDS]
    )
    return counts.unpivot([], list(ERROR_KINDS), "error_kind", "failed_rows")
