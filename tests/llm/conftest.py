from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCUMENT_SCHEMA

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    *(
        "a.b",
        "component",
        "copy",
        "cues",
        "document",
        "fingerprint",
        "ids",
        "kept",
        "leader",
        "line",
        "lines",
        "n",
    ),
    *(
        "n_lines",
        "n_tokens",
        "rank",
        "removed",
        "removed_lines",
        "rest",
        "row",
        "score",
        "term",
        "word",
        "words",
    ),
]


@pytest.fixture
def documents(table) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from (id, text) rows, adding colliding column names."""
    return (
        lambda rows: table(DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))
    )
