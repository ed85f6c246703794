"""Corpus pipeline: filter toxic documents, deduplicate lines, remove near-duplicates and pack training sequences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from skyledger.functions.base import quoted
from skyledger.llm.line_dedup import dedupe_lines
from skyledger.llm.queries import sequence_layout, toxicity_model
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.steps import shuffle_cleanup_enabled
from skyledger.llm.toxicity import THRESHOLD
from skyledger.operators.columns import other_columns
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score strictly below the threshold, preserving all columns regardless of name.

    Texts are scored without truncation. Null and empty texts contain no toxicity cues and are kept.
    Duplicate rows are kept or dropped together. Empty input produces empty output.
    """
    scored_df = toxicity_model(docs, sf_dir).score(_nest_extra_columns(docs))
    return _unnest_extra_columns(
        scored_df.filter(col("score") < THRESHOLD), docs.columns
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, keeping every row and recomputing `n_chars` (null for null text).

    Documents are ordered by `doc_id`, nulls last, then by text hash. Duplicate rows count as one document and are all
    kept. Lines are compared without truncation. Other columns are preserved regardless of name, and empty input
    produces empty output.
    """
    return _unnest_extra_columns(
        dedupe_lines(_nest_extra_columns(docs)),
        docs.columns,
        n_chars=length("text").cast("long"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, preserving all columns regardless of name.

    The retained row has the group's smallest `doc_id`; exact duplicates also collapse to one row. Texts are hashed
    without truncation. Null and empty texts, including those emptied by an earlier stage, form one group. Empty input
    produces empty output.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences of 4096 tokens, reading only `doc_id` and `text`.

    Longer texts are split into chunks, and a null or empty text yields only an end token. Duplicate rows and rows with
    null IDs each get their own chunks. Equal-length chunks are ordered by `doc_id`. Empty input produces empty output.
    """
    return sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the lake's documents, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with shuffle_cleanup_enabled(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting non-text columns in a `rest` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        struct(*map(quoted, other_columns(docs, "text"))).alias("rest"),
    )


def _unnest_extra_columns(
    df: DataFrame, column_names: list[str], **overrides: Column
) -> DataFrame:
    """Restore the columns nested by `_nest_extra_columns`, applying any `overrides`."""
    overrides["text"] = col("text")
    return df.select(
        *(overrides.get(name, col("rest")[name]).alias(name) for name in column_names)
    )
