"""Split curated offers into clean and quarantined rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_contains, count_if, size, when

from offerlake.operators.quality import CHECKS, with_failed_checks
from offerlake.sources.files import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The stored clean and quarantine partitions, which together hold every input row, and failure counts per check."""

    clean: DataFrame
    quarantine: DataFrame
    failures: dict[str, int]


def validate_offers(
    offers: DataFrame, output_dir: str, checks: Mapping[str, str] = CHECKS
) -> ValidationResult:
    """Write the ``verdict=clean`` and ``verdict=quarantine`` partitions of ``<output_dir>/offers`` in a single pass."""
    observation = Observation()
    failure_counts = (
        count_if(array_contains("failed_checks", name)).alias(name) for name in checks
    )
    verdict = when(size("failed_checks") > 0, "quarantine").otherwise("clean")
    validated = (
        with_failed_checks(offers, checks)
        .withColumn("verdict", verdict)
        .observe(observation, *failure_counts)
    )
    stored = overwrite_table(validated, output_dir, "offers", partition_by=["verdict"])
    log.info("Rows failing each check: %s", observation.get)
    return ValidationResult(
        clean=stored.where("verdict = 'clean'").drop("verdict", "failed_checks"),
        quarantine=stored.where("verdict = 'quarantine'").drop("verdict"),
        failures=observation.get,
    )
