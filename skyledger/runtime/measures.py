"""Collect metrics such as row counts without an extra pass over the data."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


def observe_metric(
    df: DataFrame, metric_expr: str
) -> tuple[DataFrame, Callable[[], Any]]:
    """Attach a SQL aggregate to `df` and return the DataFrame with a getter for the value, available after the write.

    Apply this after the last shuffle: earlier stages may run twice or be optimised away.
    """
    observation = Observation()
    return (
        df.observe(observation, expr(f"{metric_expr} AS measure")),
        lambda: observation.get["measure"],
    )
