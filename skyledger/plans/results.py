"""The result type returned by jobs that write an output."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's written output, with the row counts or data quality metrics collected during the run."""

    table: DataFrame
    figures: dict[str, float]


def finished(job: str, table: DataFrame, **metrics: float) -> JobResult:
    """Log a job's metrics and return them with its output table."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return JobResult(table, metrics)
