"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from skyledger.functions.base import quoted
from tests.comparison import collect_sorted_rows
from tests.llm.conftest import COLLIDING_COLUMN_NAMES
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words, generate_text


def rewrap_lines(words, seed):
    """Join words with random line breaks, so that only document-level deduplication detects the copies."""
    boundaries = [
        0,
        *sorted(random.Random(seed).sample(range(1, len(words)), 2 + seed * 9)),
        len(words),
    ]
    return "\n".join(
        " ".join(words[start:stop]) for start, stop in zip(boundaries, boundaries[1:])
    )


@pytest.fixture
def write_lake(documents, table, tmp_path):
    def write(rows, labels):
        docs_df = documents(rows).withColumn("n_chars", length("text").cast("long"))
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        table("doc_id long, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output(spark, write_lake):
    toxic_rows = [(n, f"{generate_text(30, n)} idiot") for n in range(20)]
    clean_rows = [
        (n, f"{generate_text(30, n)}\nSubscribe to our letter!") for n in range(20, 120)
    ]
    duplicate_rows = [
        (200 + seed, rewrap_lines(generate_words(400, 555), seed)) for seed in range(2)
    ]
    rows = [
        *toxic_rows,
        *clean_rows,
        *duplicate_rows,
        (300, f"{generate_text(30, 300)} 1 d 1 0 t"),
        (301, generate_text(30_000, 301)),
        *EDGE_CASE_ROWS,
    ]
    lake = write_lake(rows, [(n, int(n < 20)) for n in range(120)])

    docs_df = spark.read.parquet(f"{lake}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, lake).write.parquet(f"{lake}/{name}")
        schema = docs_df.schema
        docs_df = spark.read.parquet(f"{lake}/{name}")
        assert (
            docs_df.schema == schema
            and docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        assert set(
            collect_sorted_rows(docs_df, *map(quoted, COLLIDING_COLUMN_NAMES))
        ) == {("extra",) * len(COLLIDING_COLUMN_NAMES)}
        stage_outputs.append(collect_sorted_rows(docs_df, "doc_id", "text"))

    non_toxic, line_deduped, doc_deduped = stage_outputs
    assert set(rows) - set(non_toxic) == {*toxic_rows, rows[122]}
    assert len(line_deduped) == len(non_toxic) and [
        i for i, text in line_deduped if "Subscribe" in (text or "")
    ] == [20]
    assert set(line_deduped) - set(doc_deduped) == {
        duplicate_rows[1],
        (1001, ""),
        (None, None),
    } and len(set(doc_deduped)) == len(doc_deduped)
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, lake), "doc_id", "piece")
    assert [doc_id for doc_id, piece in pieces if not piece] == [
        doc_id for doc_id, _ in doc_deduped
    ]
    assert {doc_id for doc_id, piece in pieces if piece} == {301}


def test_line_deduplication_finds_all_near_duplicates_among_lines_with_same_words(
    spark, write_lake
):
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(20)]
    lines = [rng.sample(vocabulary, 20) for _ in range(150)]
    near_duplicates = [
        [*words[:3], *words[4:9], words[3], *words[9:12], *words[13:], words[12]]
        for words in lines
    ]
    rows = list(enumerate(map(" ".join, lines + near_duplicates)))
    lake = write_lake(rows, [])
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, spark.read.parquet(f"{lake}/documents.parquet"), lake
    )
    assert (
        collect_sorted_rows(deduped_df.filter("text != ''"), "doc_id", "text")
        == rows[:150]
    )


def test_handles_empty_corpus(spark, write_lake):
    assert corpus_pipeline.run(spark, write_lake([], [])).collect() == []
