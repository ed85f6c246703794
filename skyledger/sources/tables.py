"""Readers for the data lake: a directory with one Parquet table per feed, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.text import MISSING_TOKENS
from skyledger.runtime.files import require_inputs
from skyledger.sources.csv_files import read_csv, with_source_order
from skyledger.sources.csv_records import Multiline
from skyledger.sources.lines import Files, index_paths_by_id


def table_path(lake: str, name: str) -> str:
    return f"{str(lake).rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    require_inputs(spark, [path])
    return spark.read.parquet(path)


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Read one raw feed table from the lake."""
    return read_parquet(spark, table_path(lake, name))


def read_tables(spark: SparkSession, lake: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, lake, name) for name in names]


def read_ordered(
    spark: SparkSession,
    path: str,
    order_col: str,
    null_values: tuple[str, ...] = MISSING_TOKENS,
    multiline: Multiline = None,
) -> DataFrame:
    """Read a Parquet or CSV input, deriving `order_col` from the source row order if the input lacks that column."""
    if is_parquet(path):
        df = read_parquet(spark, path)
        df = df if order_col in df.columns else with_source_order(df, "_stood")
    else:
        df = read_csv(
            spark, path, missing=null_values, multiline=multiline, order="_stood"
        )
    if order_col in df.columns:
        return df.drop("_stood").withColumn(order_col, df[order_col].cast("long"))
    return df.withColumnRenamed("_stood", order_col)


def get_single_parquet_path(inputs: Files) -> str | None:
    """Return the input path if it is a single Parquet table, or None if the inputs are CSV files."""
    paths = list(index_paths_by_id(inputs).values())
    if len(paths) > 1 and any(map(is_parquet, paths)):
        raise ValueError("Give either CSV files or a single Parquet table")
    return next(filter(is_parquet, paths), None)
