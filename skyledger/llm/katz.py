"""A word n-gram model with Katz backoff (Katz, 1987), trained on a full corpus and stored in sharded tables.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count. The discounted mass
is redistributed to words unseen in that context, in proportion to their lower-order probability. At the unigram level
it goes to the unknown word. The probabilities for any context sum to 1. No n-grams are pruned.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.llm.batches import prefix_sums
from skyledger.llm.ngram_tables import LookupResult, Sharding, summed
from skyledger.llm.parcels import (
    FAN_OUT,
    PARCEL_DDL,
    map_rows,
    compress_tuples,
    unpack_parcels,
    decompress_tuples,
)
from skyledger.llm.steps import materialize_to_parquet
from skyledger.llm.word_ids import (
    FIRST_WORD,
    Corpus,
    index_corpus,
    get_document_values,
    ngram_windows,
)
from skyledger.runtime.shipping import ship_library

# Following Katz, higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
BASE_SMOOTHING = 0.1
_LOW_COUNTS = range(MAX_DISCOUNTED_COUNT + 2)
# Counts and probabilities are summed in fixed point with these units, so results do not depend on summation order.
_COUNT_UNIT = 2.0**-24
_PROBABILITY_UNIT = 2.0**-62
_SHARD_SCHEMA = "part string, shard long, block binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return the amount to subtract from each count 0 to 6, given the number of n-grams with each of those counts.

    If the formula is invalid for some count, the discounting cutoff is lowered. If no cutoff works, as in a tiny
    corpus, fall back to an absolute discount of 0.5.
    """
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(count_of_counts[1 : cutoff + 1])
            or (
                correction := (cutoff + 1)
                * count_of_counts[cutoff + 1]
                / count_of_counts[1]
            )
            >= 1
        ):
            continue
        discounts = {
            r: (r - (r + 1) * count_of_counts[r + 1] / count_of_counts[r])
            / (1 - correction)
            for r in range(1, cutoff + 1)
        }
        discounts = {
            r: round(discount / _COUNT_UNIT) * _COUNT_UNIT
            for r, discount in discounts.items()
        }
        if all(0 < discount < r for r, discount in discounts.items()):
            return [discounts.get(r, 0.0) for r in _LOW_COUNTS]
    return [0.0, *[0.5] * MAX_DISCOUNTED_COUNT, 0.0]


@dataclass(frozen=True)
class Parameters:
    """Model parameters that are small enough to send to every task.

    `word_counts` holds (count, number of words with that count) pairs in descending count order. Word ids are assigned
    in the same order, so this determines the count of any id. N tokens have at most sqrt(2N) distinct counts.
    """

    word_counts: list[list[int]]
    discounts: list[list[float]]
    shards: int
    fan_out: int

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def tokens(self) -> int:
        return sum(count * num_words for count, num_words in self.word_counts)

    @property
    def words(self) -> int:
        return sum(num_words for _, num_words in self.word_counts)

    @property
    def sharding(self) -> Sharding:
        return Sharding(self.shards, self.fan_out)

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        counts, num_words = np.array([[0, FIRST_WORD], *self.word_counts]).T
        return counts[np.searchsorted(np.cumsum(num_words), ids, side="right")]

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def probability(
        self, ngrams: np.ndarray, lookup_result: LookupResult
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context, using the looked-up table entries."""
        order = len(ngrams)
        if order == 1:
            counts, num_words = np.array([[0, 0], *self.word_counts]).T
            total, backoff_mass = _reserve_backoff_mass(
                self.tokens, self.discount(1, counts) @ num_words
            )
            count = self.count_of(ngrams[0])
            return (
                np.where(count > 0, count - self.discount(1, count), backoff_mass)
                / total
            )
        lower_order_prob = self.probability(ngrams[1:], lookup_result)
        (count,) = lookup_result.get(f"ngrams-{order}", np.zeros((1, 1), np.int64))
        total, weight = lookup_result.get(
            f"contexts-{order}", np.zeros((2, 1), np.int64)
        )
        backoff_prob = (
            np.where(total > 0, weight.view(np.float64), 1) * lower_order_prob
        )
        return np.where(
            count > 0,
            (count - self.discount(order, count)) / np.maximum(total, 1),
            backoff_prob,
        )


class KatzModel:
    """A model stored in a directory as `vocabulary`, `parameters`, and per-order n-gram and context `tables`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null or empty text
    yields only that token. Every row counts as a document, even if its id or text is duplicated or its id is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parameters: Parameters,
        corpus: Corpus | None = None,
    ):
        self._spark = spark
        self._path = path
        self._corpus = corpus
        self.parameters = parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str,
        order: int = 2,
        training: Column | None = None,
        tokens_per_shard: int = 1_500_000,
        fan_out: int = FAN_OUT,
    ) -> "KatzModel":
        """Fit on the documents where `training` is true (all by default) and write the model to a new directory.

        With no training documents, every token is unknown and has probability 1.
        """
        if order < 1:
            raise ValueError(f"The order must be at least 1, not {order}")
        spark = docs.sparkSession
        corpus = index_corpus(
            docs, f"{path}/vocabulary", lit(True) if training is None else training
        )
        histogram_df = (
            spark.read.parquet(f"{path}/vocabulary")
            .groupBy(col("count").alias("seen"))
            .count()
        )
        word_counts = sorted(map(list, histogram_df.collect()), reverse=True)
        count_of_counts = [dict(word_counts).get(count, 0) for count in _LOW_COUNTS]
        unigram_params = Parameters(
            word_counts, [good_turing_discounts(count_of_counts)], 1, fan_out
        )
        model = cls(
            spark,
            path,
            replace(
                unigram_params, shards=unigram_params.tokens // tokens_per_shard + 1
            ),
            corpus,
        )
        for _ in range(1, order):
            model._add_order()
        params_json = lit(json.dumps(asdict(model.parameters))).alias("json")
        materialize_to_parquet(
            spark.range(1, numPartitions=1).select(params_json), f"{path}/parameters"
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        ship_library(spark)
        return cls(
            spark,
            path,
            Parameters(
                **json.loads(spark.read.parquet(f"{path}/parameters").first().json)
            ),
        )

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score documents. By default, score everything passed to `fit` without rereading the source.

        Each row has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and two log10 probabilities of the whole
        text: `score` from this model, and `base_score` from a unigram baseline with additive smoothing of 0.1.
        """
        corpus = (
            self._corpus
            if docs is None
            else index_corpus(docs, f"{self._path}/vocabulary")
        )
        if corpus is None:
            raise ValueError("A loaded model needs documents to score")
        parameters = self.parameters
        base_total = parameters.tokens + BASE_SMOOTHING * (parameters.words + 1)

        def score_chunk(
            chunk: pa.Table, ngrams: np.ndarray, lookup_result: LookupResult
        ) -> pa.Table:
            lengths = get_document_values(chunk, "lengths")
            counts = parameters.count_of(ngrams[-1])
            starts = prefix_sums(lengths)[:-1]
            return pa.table(
                {
                    "doc_id": chunk["doc_ids"][0].values,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(
                        np.log10((counts + BASE_SMOOTHING) / base_total), starts
                    ),
                    "score": np.add.reduceat(
                        np.log10(parameters.probability(ngrams, lookup_result)), starts
                    ),
                }
            )

        chunks = corpus.chunks.withColumnRenamed("chunk", "asker")
        return self._consult(
            chunks,
            corpus.count,
            lambda chunk: ngram_windows(chunk, parameters.order),
            score_chunk,
            _SCORE_SCHEMA,
        )

    def ngrams(self, order: int) -> DataFrame:
        """Return one row per stored n-gram of the given order (2 or higher), with its vocabulary `ids` and `count`."""
        return self._unpacked(f"ngrams-{order}", order, {"count": "long"})

    def contexts(self, order: int) -> DataFrame:
        """Return one row per n-gram context, with its `ids`, normalizing count `total` and backoff `weight`."""
        return self._unpacked(
            f"contexts-{order}", order - 1, {"total": "long", "weight": "double"}
        )

    def _unpacked(
        self, table_name: str, key_width: int, value_types: dict[str, str]
    ) -> DataFrame:
        def unpack_shard(shard: pa.Table) -> Iterator[pa.Table]:
            ids, fields = np.split(decompress_tuples(shard["block"][0]), [key_width])
            id_lists = pa.ListArray.from_arrays(
                np.arange(0, ids.size + 1, key_width, np.int32), ids.T.ravel()
            )
            yield pa.table(
                {"ids": id_lists}
                | {
                    name: field.view(value_types[name])
                    for name, field in zip(value_types, fields)
                }
            )

        schema = ", ".join(["ids array<long>", *map(" ".join, value_types.items())])
        return map_rows(
            self._spark.read.parquet(f"{self._path}/tables/{table_name}"),
            unpack_shard,
            schema,
        )

    def _consult(
        self,
        requests: DataFrame,
        num_requests: int,
        get_ngrams: Callable,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        """Look up the suffixes of each request's n-grams in all tables built so far, via `Sharding.looked_up`."""
        orders = range(2, self.parameters.order + 1)
        key_slices = {f"ngrams-{n}": slice(-n, None) for n in orders} | {
            f"contexts-{n}": slice(-n, -1) for n in orders
        }
        tables = (
            self._spark.read.parquet(
                *(f"{self._path}/tables/{name}" for name in key_slices)
            )
            if key_slices
            else None
        )
        return self.parameters.sharding.looked_up(
            requests, num_requests, get_ngrams, tables, key_slices, finalize, schema
        )

    def _add_order(self) -> None:
        order = self.parameters.order + 1
        tables_dir = f"{self._path}/tables"
        ngrams_df = materialize_to_parquet(
            _ngram_counts(self._corpus, order, self.parameters.sharding),
            f"{tables_dir}/ngrams-{order}",
        )
        count_of_counts = ngrams_df.selectExpr(
            *(f"coalesce(sum(spectrum[{count}]), 0)" for count in _LOW_COUNTS)
        ).first()
        new_params = replace(
            self.parameters,
            discounts=[
                *self.parameters.discounts,
                good_turing_discounts(count_of_counts),
            ],
        )
        materialize_to_parquet(
            self._backoff_weights(ngrams_df, new_params),
            f"{tables_dir}/contexts-{order}",
        )
        self.parameters = new_params

    def _backoff_weights(
        self, ngrams_df: DataFrame, new_params: Parameters
    ) -> DataFrame:
        """Compute each context's total and weight: its discounted mass over the lower-order mass of unseen words."""
        order = new_params.order
        sharding = new_params.sharding
        table_name = f"contexts-{new_params.order}"

        def compute_partial_sums(
            shard: pa.Table, ngrams: np.ndarray, lookup_result: LookupResult
        ) -> pa.Table:
            counts = decompress_tuples(shard["block"][0])[-1]
            backoff_mass = np.rint(
                new_params.discount(order, counts) / _COUNT_UNIT
            ).astype(np.int64)
            seen_mass = (
                new_params.probability(ngrams[1:], lookup_result) / _PROBABILITY_UNIT
            ).astype(np.int64)
            return sharding.send(
                table_name,
                shard["asker"][0].as_py(),
                *summed(ngrams[:-1], counts, backoff_mass, seen_mass),
            )

        def compute_weights(parcels: pa.Table) -> pa.Table:
            partial_sums = unpack_parcels(parcels)
            contexts, total, backoff_mass, seen_mass = summed(
                partial_sums[:-3], *partial_sums[-3:]
            )
            total, backoff_mass = _reserve_backoff_mass(
                total, backoff_mass * _COUNT_UNIT
            )
            unseen_mass = (
                np.maximum(int(1 / _PROBABILITY_UNIT) - seen_mass, 1)
                * _PROBABILITY_UNIT
            )
            return _build_shard_row(
                parcels,
                contexts,
                total,
                (backoff_mass / total / unseen_mass).view(np.int64),
            )

        shards = ngrams_df.selectExpr("shard AS asker", "block")
        partial_sums_df = self._consult(
            shards,
            sharding.shards,
            _unpack_shard_ngrams,
            compute_partial_sums,
            PARCEL_DDL,
        )
        return (
            sharding.route.delivered(partial_sums_df)
            .groupBy("to")
            .applyInArrow(compute_weights, _SHARD_SCHEMA)
        )


def _ngram_counts(corpus: Corpus, order: int, sharding: Sharding) -> DataFrame:
    """Count the training n-grams into shards. `spectrum` holds each shard's count-of-counts for the low counts."""

    def count_chunk(chunk: pa.Table) -> Iterator[pa.Table]:
        training_mask = np.repeat(
            get_document_values(chunk, "training"),
            get_document_values(chunk, "lengths"),
        )
        ngrams = ngram_windows(chunk, order).compress(training_mask, axis=1)
        partial_counts = summed(ngrams, np.ones(ngrams.shape[1], np.int64))
        yield sharding.send(
            f"ngrams-{order}", chunk["chunk"][0].as_py(), *partial_counts
        )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        partial_counts = unpack_parcels(parcels)
        ngrams, counts = summed(partial_counts[:-1], partial_counts[-1])
        count_of_counts = np.bincount(
            counts[counts < len(_LOW_COUNTS)], minlength=len(_LOW_COUNTS)
        )
        return _build_shard_row(parcels, ngrams, counts).append_column(
            "spectrum", [[count_of_counts]]
        )

    parcels = sharding.route.delivered(map_rows(corpus.chunks, count_chunk, PARCEL_DDL))
    return parcels.groupBy("to").applyInArrow(
        merge_counts, f"{_SHARD_SCHEMA}, spectrum array<long>"
    )


def _unpack_shard_ngrams(shard: pa.Table) -> np.ndarray:
    return decompress_tuples(shard["block"][0])[:-1]


def _build_shard_row(parcels: pa.Table, *fields: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "part": parcels["part"][:1],
            "shard": parcels["to"][:1],
            "block": [compress_tuples(np.vstack(fields))],
        }
    )


def _reserve_backoff_mass(
    total: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount to contexts whose counts are all too high to discount, so no word has zero probability."""
    return total + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)
