"""Base classes and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, to_date, trunc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.functions.base import ColumnOrName

# Partition granularity. Choose roughly the time span of one batch, since a batch scans the partitions it affects.
Period = Literal["day", "week", "month"]


def period_start(time_col: ColumnOrName, period: Period) -> Column:
    """Truncate a date or timestamp to the first day of its period."""
    return to_date(time_col) if period == "day" else trunc(time_col, period)


def get_affected_partitions(
    df: DataFrame, period: Period, *time_cols: ColumnOrName
) -> list[str]:
    """Return the distinct partition values that the given time columns fall in."""
    period_starts = explode(
        array(
            *(period_start(time_col, period).cast("string") for time_col in time_cols)
        )
    )
    return [start for (start,) in df.select(period_starts).distinct().collect()]


def batch_number(delivery_id: str) -> Column:
    """Extract the batch ID from a `TableJob` delivery ID. It increases monotonically, so it can order row versions."""
    return lit(int(delivery_id.removeprefix("batch-"))).cast("long")


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint under one directory and resumes from there on restart."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the input streams without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, *streams: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime="1 minute"`."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all available input, then stop."""
        query = self.start(*streams, availableNow=True)
        query.awaitTermination()
        return query


class TableJob(StreamJob):
    """A streaming job that writes each micro-batch to stored tables as one delivery.

    On restart, Spark replays the unfinished batch with the same batch ID, and table writes are idempotent per delivery.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
        )
