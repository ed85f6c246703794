"""Tables keyed by n-grams of word ids, split into shards that fit in a single task's memory.

Each Parquet row holds one shard of one `part`: its tuples, sorted by n-gram and compressed. Shards are assigned by
hashing the whole n-gram, and every task aggregates or deduplicates before the shuffle, so frequent words and phrases do
not cause skew.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.parcels import (
    FAN_OUT,
    PARCEL_DDL,
    ShuffleRouter,
    map_rows,
    unpack_parcels,
    decompress_tuples,
)

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

LookupResult = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Sharding:
    shards: int
    fan_out: int = FAN_OUT

    @property
    def route(self) -> ShuffleRouter:
        return ShuffleRouter(self.shards, self.fan_out)

    def send(
        self, part: str, sender: int, ngrams: np.ndarray, *values: np.ndarray
    ) -> pa.Table:
        """Hash-partition n-grams and their values into parcels addressed to their shards. Runs inside a task."""
        hashes = np.zeros(ngrams.shape[1], np.uint64)
        for field in ngrams:
            hashes = (hashes + field.view(np.uint64)) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        shard_ids = (hashes % np.uint64(self.shards)).view(np.int64)
        return self.route.send(part, sender, shard_ids, np.vstack([ngrams, *values]))

    def looked_up(
        self,
        queries: DataFrame,
        num_queries: int,
        extract_ngrams: Callable[[pa.Table], np.ndarray],
        tables: DataFrame | None,
        key_fields: Mapping[str, slice],
        build_result: Callable[[pa.Table, np.ndarray, LookupResult], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up the n-grams of each row in `queries` and pass the values to `build_result`.

        The `num_queries` rows must be numbered from 0 in the `asker` column. `key_fields` maps each part of `tables` to
        the n-gram fields used as its lookup key. For each part, `build_result` receives the stored values of every
        n-gram, or zeros for missing ones. Only distinct keys are shuffled, and only matches are sent back.
        """
        if not key_fields:
            return map_rows(
                queries,
                lambda query: [build_result(query, extract_ngrams(query), {})],
                schema,
            )
        response_router = ShuffleRouter(num_queries, self.fan_out)

        def build_requests(query: pa.Table) -> Iterator[pa.Table]:
            query_id = query["asker"][0].as_py()
            ngrams = extract_ngrams(query)
            for part, fields in key_fields.items():
                keys = distinct(ngrams[fields])[0]
                yield self.send(
                    part,
                    query_id,
                    keys,
                    np.full(keys.shape[1], query_id),
                    np.arange(keys.shape[1]),
                )

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests) or not len(shard):
                return requests.slice(0, 0)
            requested = unpack_parcels(requests)
            stored = decompress_tuples(shard["block"][0])
            key_width = len(requested) - 2
            hits, positions = _search_ngrams(requested[:key_width], stored[:key_width])
            responses = np.vstack(
                [requested[-1, hits], stored[key_width:].take(positions, axis=1)]
            )
            return response_router.send(
                shard["part"][0].as_py(),
                shard["shard"][0].as_py(),
                requested[-2, hits],
                responses,
            )

        def merge_responses(query: pa.Table, responses: pa.Table) -> pa.Table:
            ngrams, values_by_part = extract_ngrams(query), {}
            for part, fields in key_fields.items():
                if len(part_responses := responses.filter(pc.field("part") == part)):
                    (keys, inverse), matches = distinct(ngrams[fields]), unpack_parcels(
                        part_responses
                    )
                    values = np.zeros((len(matches) - 1, keys.shape[1]), np.int64)
                    values[:, matches[0]] = matches[1:]
                    values_by_part[part] = values.take(inverse, axis=1)
            return build_result(query, ngrams, values_by_part)

        requests = self.route.delivered(
            map_rows(queries, build_requests, PARCEL_DDL)
        ).groupBy("part", "to")
        shards = tables.select("part", "shard", "block").groupBy("part", "shard")
        responses = response_router.delivered(
            requests.cogroup(shards).applyInArrow(probe_shard, PARCEL_DDL)
        )
        return (
            queries.groupBy("asker")
            .cogroup(responses.groupBy("to"))
            .applyInArrow(merge_responses, schema)
        )


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    order, is_run_start = _sorted_runs(ngrams)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return ngrams.take(order[is_run_start], axis=1), inverse


def summed(ngrams: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct n-grams and the per-n-gram sums of each value array."""
    order, is_run_start = _sorted_runs(ngrams)
    starts = np.flatnonzero(is_run_start)
    return ngrams.take(order[starts], axis=1), *(
        np.add.reduceat(value[order], starts) for value in values
    )


def _sorted_runs(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = _sort_keys(ngrams)
    order = np.argsort(keys)
    return order, np.diff(keys[order], prepend=-1) != 0


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as a single integer that preserves ordering and equality."""
    keys = ngrams[0]
    for field in ngrams[1:]:
        base = int(field.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + field
    return keys


def _search_ngrams(
    requested: np.ndarray, stored: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the requested n-grams found in `stored`, which must be sorted, and their positions in it."""
    requested_keys, stored_keys = np.split(
        _sort_keys(np.hstack([requested, stored])), [requested.shape[1]]
    )
    positions = np.searchsorted(stored_keys, requested_keys).clip(
        max=len(stored_keys) - 1
    )
    hits = np.flatnonzero(stored_keys[positions] == requested_keys)
    return hits, positions[hits]
