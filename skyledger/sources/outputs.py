"""Helpers for overwriting output directories."""

import logging

from pyspark.sql import DataFrame

from skyledger.runtime.files import require_safe_overwrite
from skyledger.runtime.measures import observe_metric

log = logging.getLogger(__name__)


def overwrite_output(
    df: DataFrame, path: str, file_format: str, **options: str | bool
) -> int:
    """Overwrite `path` with a DataFrame and return the row count observed during the write.

    Spark makes the files visible only after every task has committed, so an interrupted run leaves no partial rows,
    and the next run overwrites whatever remains.
    """
    require_safe_overwrite(df.sparkSession, path)
    observed_df, get_row_count = observe_metric(df, "count(*)")
    observed_df.write.format(file_format).options(**options).mode("overwrite").save(
        path
    )
    row_count = get_row_count()
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite `path` with a Parquet table and return the row count."""
    return overwrite_output(df, path, "parquet")


def write_and_reload_parquet(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a DataFrame as Parquet and return the reloaded DataFrame and its row count."""
    row_count = write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path), row_count


def write_and_reload_text(lines: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a single string column as text lines and return the reloaded DataFrame and its row count."""
    row_count = overwrite_output(lines, path, "text")
    return lines.sparkSession.read.text(path).toDF(*lines.columns), row_count
