import contextlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.cli import main
from skyledger.runtime.session import build_session
from tests.awkward_lake import build_edge_case_lake

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # The suite runs many short jobs, which finish faster without the JVM's optimising (C2) compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    lake_dir = tmp_path_factory.mktemp("awkward-lake")
    build_edge_case_lake(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", lake_dir)
    return str(lake_dir)


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, rows: Sequence[tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides Spark config for the duration of the test."""
    with contextlib.ExitStack() as stack:

        def override_conf(settings: dict[str, str]) -> None:
            for key, value in settings.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield override_conf


@pytest.fixture
def write_file(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes lines to a temporary file and returns its path."""

    def write(name: str, *lines: str, end: str = "\n") -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + end for line in lines).encode())
        return str(path)

    return write


@pytest.fixture
def command(spark: SparkSession, capsys: pytest.CaptureFixture) -> Callable[..., dict]:
    """Return a function that runs a CLI command and parses the JSON metrics it prints."""

    def run(name: str, *flags: str, **options: object) -> dict:
        argv = [name, *flags]
        for option, value in options.items():
            argv += [
                f"--{option.replace('_', '-')}",
                *map(str, value if isinstance(value, list) else [value]),
            ]
        main(argv)
        return json.loads(capsys.readouterr().out)

    return run
