"""Production configurations of the corpus operators over `documents`, `labels`, `embeddings` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, format_string, lit

from skyledger.functions.base import named_columns
from skyledger.llm.byte_bpe import ByteCodec
from skyledger.llm.katz import KatzModel
from skyledger.llm.lexical_search import ranked_search
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_dedup import dedupe_lines
from skyledger.llm.packing import tokenize_and_split, pack_pieces
from skyledger.llm.sentence_pieces import PieceCodec
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.token_counts import with_token_counts
from skyledger.llm.top_k import quantize_vectors, top_k
from skyledger.llm.toxicity import THRESHOLD, ToxicityModel
from skyledger.llm.vocabularies import tokenizer_file
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NGRAM_ORDER = 2


def toxicity_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's toxicity probability and contributing cues. 20% of labels are held out from training."""
    docs = read_table(spark, lake, "documents")
    prediction_cols = named_columns(
        held_out=_is_held_out(one_in=5),
        score="score",
        predicted=f"int(score >= {THRESHOLD})",
    )
    return (
        toxicity_model(docs, lake)
        .score(docs)
        .select("doc_id", *prediction_cols, "cues")
    )


def toxicity_model(docs: DataFrame, lake: str) -> ToxicityModel:
    """Fit a toxicity model on the given documents, using the 80% training split of the lake's labels."""
    return ToxicityModel.fit(
        docs,
        read_table(docs.sparkSession, lake, "labels").filter(~_is_held_out(one_in=5)),
    )


def token_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2048-token context window."""
    counts_df = with_token_counts(
        read_table(spark, lake, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def byte_bpe_round_trip(spark: SparkSession, lake: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    codec = ByteCodec(tokenizer_file(BYTE_RANKS))
    encoded_df = codec.encode(read_table(spark, lake, "documents"), decoded=True)
    return encoded_df.select(
        "doc_id",
        *named_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(decoded_bytes, 256)",
            chars_covered="bigint(coalesce(try_element_at(ends, -1), 0))",
        ),
    )


def deduplicated_lines(spark: SparkSession, lake: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, and report the lines removed per document."""
    deduped_df = dedupe_lines(
        read_table(spark, lake, "documents").select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id", "text", "n_lines", "size(removed_lines) AS n_removed", "removed_lines"
    )


def license_report(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's licenses: those named verbatim (`base_labels`) and all fuzzy notice matches (`labels`)."""
    return scan_licenses(read_table(spark, lake, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_places AS n_base",
        "first_word",
        "last_word",
        "array_join(verbatim_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def packed_sequences(spark: SparkSession, lake: str) -> DataFrame:
    """Return the position of each document piece within packed 4096-token training sequences."""
    return sequence_layout(read_table(spark, lake, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack the given documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Score each document's probability under a Katz backoff bigram model trained on 90% of the documents."""
    docs = read_table(spark, lake, "documents")
    held_out = _is_held_out(one_in=10)
    model = KatzModel.fit(
        docs, make_scratch_path(spark, "katz-model"), NGRAM_ORDER, training=~held_out
    )
    extra_cols = {
        "held_out": held_out,
        "train_tokens": lit(model.parameters.tokens).cast("long"),
    }
    scores = model.score().withColumns(extra_cols)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, lake: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component at Hamming distance <= 2."""
    groups = near_duplicate_groups(read_table(spark, lake, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_vectors(spark: SparkSession, lake: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, with components quantized to 1/64."""
    vectors = quantize_vectors(read_table(spark, lake, "embeddings"), scale=64)
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def sentence_piece_round_trip(spark: SparkSession, lake: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    encoded_df = PieceCodec(tokenizer_file(PIECE_MODEL)).encode(
        read_table(spark, lake, "documents"), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        *named_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded_text, 256)",
        ),
    )


def best_matching_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Return the top 10 lexical matches for each benchmark item, to detect possible training data contamination."""
    return ranked_search(
        read_table(spark, lake, "benchmark"), read_table(spark, lake, "documents"), k=10
    )


def _is_held_out(one_in: int) -> Column:
    """Return a deterministic, non-null predicate that holds out about one in `one_in` ids for model evaluation."""
    return expr(f"crc32(string(doc_id)) % {one_in} <=> 0")
