"""Shared DataFrame helpers for the corpus operators: word tokenization, document keys and checkpointing."""

import re
from contextlib import AbstractContextManager
from string import ascii_lowercase, digits, punctuation
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    split,
)

from skyledger.functions.base import ColumnOrName, column
from skyledger.runtime.scratch import checkpointed, checkpointed_with
from skyledger.runtime.session import session_setting

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thai, kana and ideographs are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_LETTER = rf"[\w&&[^{_UNSPACED_SCRIPTS}]]"
WORD = rf"(?U){_LETTER}+|[{_UNSPACED_SCRIPTS}]"
# Listing the most common characters explicitly avoids a Unicode category lookup for them.
_COMMON_LETTERS = f"{ascii_lowercase}{digits}ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_COMMON_PUNCTUATION = re.escape(punctuation.replace("_", ""))
# A run of space-separated words. Trailing punctuation is consumed to avoid a match attempt at each character.
_PHRASE = rf"(?U)((?:[ {_COMMON_LETTERS}]+|{_LETTER})++|[{_UNSPACED_SCRIPTS}])[ {_COMMON_PUNCTUATION}]*"


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return expr("make_valid_utf8(coalesce(text, ''))")


def tokenize_words(text: ColumnOrName) -> Column:
    """Return the lowercased matches of `WORD` in text of any script. Null gives an empty array.

    Regex matching is far more expensive than splitting on spaces, so whole phrases are matched and then split.
    """
    phrases = regexp_extract_all(lower(column(text)), lit(_PHRASE), 1)
    return array_remove(split(concat_ws(" ", phrases), " "), "")


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with duplicate or null ids. Sorts by id, nulls last."""
    return expr(
        "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'digest', xxhash64(text))"
    )


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each job's shuffle files on completion. Intended for jobs that write to shared storage.

    The setting is session-scoped, so a concurrent job on another thread also loses its shuffle files and must
    recompute them if its result is reused. Run such jobs in a separate `spark.newSession()`.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP, "true")


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files."""
    with shuffle_cleanup_enabled(df.sparkSession):
        return checkpointed(df.select("*"))


def checkpoint_with_metric(df: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint like `settled`, and also return the SQL aggregate `metric_expr`, computed in the same pass."""
    with shuffle_cleanup_enabled(df.sparkSession):
        return checkpointed_with(df, metric_expr)


def materialize_to_parquet(
    df: DataFrame, path: str, compressed: bool = True
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, clean up its shuffle files and read it back.

    Rows may be megabytes each. Hashes compress poorly, so a table of them is written faster with `compressed=False`.
    """
    options = {
        "compression": "zstd",
        "parquet.page.size.row.check.min": "1",
        "parquet.block.size": str(16 << 20),
    }
    if not compressed:
        options |= {"compression": "uncompressed", "parquet.enable.dictionary": "false"}
    with shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
