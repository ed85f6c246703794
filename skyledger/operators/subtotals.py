"""Subtotals of additive measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.columns import other_columns, union_by_name


def with_subtotals(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Sum all non-key columns at each named `level`, listed finest first, and add a grand `total`.

    Keys that are rolled up at a level are null. Unlike `rollup`, this returns a total row even for empty input.
    """
    keys = next(iter(levels.values()))

    def build_grouping_sql(level: str, group_keys: Sequence[str]) -> str:
        fields = (f"'{key}', {key if key in group_keys else 'NULL'}" for key in keys)
        return f"named_struct('level', '{level}', {', '.join(fields)})"

    measure_cols = other_columns(df, *keys)
    groupings_sql = ", ".join(
        build_grouping_sql(level, group_keys)
        for level, group_keys in {**levels, "total": ()}.items()
    )
    expanded_df = df.selectExpr(f"inline(array({groupings_sql}))", *measure_cols)
    total_row_df = df.sparkSession.sql("SELECT 'total' AS level")
    sum_exprs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_cols)
    return (
        union_by_name([expanded_df, total_row_df])
        .groupBy("level", *keys)
        .agg(*sum_exprs)
    )
