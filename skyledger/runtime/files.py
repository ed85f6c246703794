"""File and path utilities for any Hadoop-compatible file system."""

import contextlib
import functools
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, in the format that file scans report."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        _get_filesystem_and_path(spark, fs.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )


def to_absolute_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return fully qualified, percent-decoded paths. JVM calls are made per directory rather than per path."""
    resolve_dir = functools.cache(
        lambda directory: unquote(to_qualified_uri(spark, directory or ".")).rstrip("/")
    )

    def resolve_path(path: str) -> str:
        parent, name = posixpath.split(path)
        return (
            resolve_dir(path)
            if name in ("", ".", "..") or parent.endswith(":")
            else f"{resolve_dir(parent)}/{name}"
        )

    return [resolve_path(str(path)) for path in paths]


def entries(spark: SparkSession, directory: str) -> list[str]:
    """List the names in a directory in sorted order, excluding the hidden ones that Spark also ignores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    paths = _jvm_array_to_strings(
        spark,
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path)),
    )
    return sorted(
        name
        for name in map(posixpath.basename, paths)
        if not name.startswith(("_", "."))
    )


def get_input_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input files as a `file` column, including empty files. The paths stay in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    files_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return files_df.selectExpr("replace(value, ':///', ':/') AS file")


def _jvm_array_to_strings(spark: SparkSession, array) -> list[str]:
    """Fetch a JVM array as strings in bulk. Iterating over it would cost one Py4J call per element."""
    return (
        spark._jvm.scala.Predef.genericWrapArray(array).mkString("\0").split("\0")
        if len(array)
        else []
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path of the form `<parent>/<label>-<uuid>`."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary directory in `parent`, named by `make_unique_path`, and delete it if the block succeeds."""
    temp_dir = make_unique_path(parent, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


def require_inputs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise if any path is missing. Paths in the same directory are checked with a single listing."""
    paths_by_dir, missing = defaultdict(list), []
    for path in map(str, paths):
        paths_by_dir[posixpath.dirname(path) or "."].append(path)
    for directory, dir_paths in paths_by_dir.items():
        listed_names = (
            set(entries(spark, directory))
            if len(dir_paths) > 1 and exists(spark, directory)
            else set()
        )
        missing += [
            path
            for path in dir_paths
            if posixpath.basename(path) not in listed_names and not exists(spark, path)
        ]
    if missing:
        raise FileNotFoundError(f"No such input: {', '.join(missing)}")


def validate_job_paths(
    spark: SparkSession, inputs: Iterable[str | None], output_path: str
) -> None:
    """Fail fast if an input is missing or would be deleted by overwriting the output."""
    input_paths = [path for path in inputs if path is not None]
    require_inputs(spark, input_paths)
    abs_output, *abs_inputs = to_absolute_paths(spark, [output_path, *input_paths])
    for path, abs_input in zip(input_paths, abs_inputs):
        if f"{abs_input}/".startswith(f"{abs_output}/"):
            raise ValueError(f"The output {output_path} would replace the input {path}")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` exists and is not a previous Spark output, so that a mistyped path cannot cause data loss."""
    if not exists(spark, path):
        return
    if not is_directory(spark, path) or not all(
        name.startswith("part-") for name in entries(spark, path)
    ):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
