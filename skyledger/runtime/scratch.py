"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import contextlib
import shutil
import tempfile
from collections.abc import Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime.files import make_unique_path, working_folder
from skyledger.runtime.measures import observe_metric

_active_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch space", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, or that the application set on its context.

    Only a session on a single machine may name none. It gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. It is only cleaned up if a `scratch_space` is active."""
    return make_unique_path(
        _active_scratch_space.get() or get_checkpoint_dir(spark), label
    )


@contextlib.contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch paths in a new directory that is deleted on success. Consume results inside the block."""
    with working_folder(spark, get_checkpoint_dir(spark), "run") as scratch_dir:
        token = _active_scratch_space.set(scratch_dir)
        try:
            yield
        finally:
            _active_scratch_space.reset(token)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that downstream steps can reuse it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpointed_with(df: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and return it with the value of a SQL aggregate computed in the same pass."""
    df, get_metric = observe_metric(df, metric_expr)
    return checkpointed(df), get_metric()
