"""Helpers for writing column expressions."""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, transform

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name, since names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def named_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression by its keyword, for `select` or `agg`. Strings are parsed as SQL expressions."""
    return [
        (
            expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced, even in a filter or conditional."""
    return transform(array(value), func)[0]


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder, since every operator in an expression costs a JVM call.

    Calls with `Column` arguments bypass the cache.
    """
    cached_build = functools.lru_cache(maxsize=256)(build)

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
