"""Backfill a streaming job by replaying the lake's history in several deliveries, restarting the job for each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.runtime.files import exists, make_directory, move
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.archive import split_into_deliveries
from skyledger.streaming.flights import watch_files
from skyledger.streaming.job import StreamJob

DEFAULT_DELIVERY_COUNT = 3


def replay_tables(
    job: StreamJob, num_deliveries: int = DEFAULT_DELIVERY_COUNT, **feeds: DataFrame
) -> DataFrame:
    """Replay tables through a job and return its output. Each keyword names the ID column that orders its table."""
    spark = job.spark
    replay_dir = make_scratch_path(job.spark, "replay")
    streams = []
    for order_col, feed in feeds.items():
        _stage_deliveries(
            feed, order_col, num_deliveries, f"{replay_dir}/staged/{order_col}"
        )
        make_directory(spark, f"{replay_dir}/inbox/{order_col}")
        reader = spark.readStream.schema(feed.schema).option(
            "recursiveFileLookup", True
        )
        streams.append(reader.parquet(f"{replay_dir}/inbox/{order_col}"))
    for delivery_index in range(num_deliveries):
        for order_col in feeds:
            staged_path = f"{replay_dir}/staged/{order_col}/delivery={delivery_index}"
            if exists(spark, staged_path):
                move(
                    spark,
                    staged_path,
                    f"{replay_dir}/inbox/{order_col}/{delivery_index}",
                )
        job.catch_up(*streams)
    return job.read()


def _stage_deliveries(
    feed: DataFrame, order_col: str, num_deliveries: int, staging_dir: str
) -> None:
    """Write a table to `staging_dir`, partitioned into consecutive ID ranges with roughly equal row counts."""
    boundaries = feed.approxQuantile(
        order_col, [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    delivery_index = sum(
        ((col(order_col) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    feed.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        staging_dir
    )


def replay_files(
    job: StreamJob,
    restored_files: Mapping[int, str],
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Replay restored archive files by moving them into the job's input directory in order, and return its output."""
    spark = job.spark
    input_dir = make_scratch_path(job.spark, "inbox")
    make_directory(spark, input_dir)
    for _, files in split_into_deliveries(restored_files, num_deliveries):
        for path in files.values():
            move(spark, path, f"{input_dir}/{path.rsplit('/', 1)[-1]}")
        job.catch_up(watch_files(spark, input_dir))
    return job.read()
