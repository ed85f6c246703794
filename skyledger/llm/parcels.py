"""Shuffle large numbers of small integer tuples in compressed batches, called parcels.

Each Spark row costs tens of bytes and about a microsecond per shuffle, which is too expensive for per-token data.
Instead, a task emits one row per destination, each holding thousands of tuples at a few bytes per tuple. Inside a task,
tuples are stored as an int64 matrix with one row per field and one column per tuple.
"""

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PARCEL_DDL = "part string, to long, sender long, block binary"
FAN_OUT = 1024
_SCHEMA = pa.schema(
    {"part": pa.string(), "to": pa.int64(), "sender": pa.int64(), "block": pa.binary()}
)


class ShuffleRouter:
    """Routes tuples to destinations numbered from 0, using a multi-stage shuffle if needed.

    Each task splits its output into at most `fan_out` parcels, so parcels stay large at any scale. If there are more
    destinations, parcels are first sent to a range of destinations, then merged and repartitioned by another shuffle.
    """

    def __init__(self, num_destinations: int, fan_out: int = FAN_OUT):
        hops = next(
            hops for hops in itertools.count(1) if fan_out**hops >= num_destinations
        )
        self._fan = math.floor(num_destinations ** (1 / hops)) + 1
        self._spans = [
            self._fan**remaining_hops for remaining_hops in reversed(range(hops))
        ]

    def send(
        self, part: str, sender: int, destinations: np.ndarray, tuples: np.ndarray
    ) -> pa.Table:
        """Partition tuples into parcels by destination. `part` identifies the kind of tuple. Runs inside a task."""
        return _partition_by_destination(
            part, sender, np.vstack([destinations, tuples]), self._spans[0]
        )

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Apply the remaining shuffle stages and return the parcels with their final destination in `to`."""
        for span in self._spans[1:]:
            merged = parcels.selectExpr(
                "part", "to", f"sender DIV {self._fan} AS sender", "block"
            )
            parcels = merged.groupBy("part", "to", "sender").applyInArrow(
                _make_relay(span), PARCEL_DDL
            )
        return parcels


def unpack_parcels(parcels: pa.Table) -> np.ndarray:
    """Decompress and concatenate the tuples from one or more parcels of the same part."""
    return _decompress_blocks(parcels)[1:]


def map_rows(
    df: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply `func` to each row as a single-row Arrow table. Intended for rows that each hold a large block of data."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for table in func(pa.table(batch.slice(row_index, 1))):
                    yield from table.to_batches()

    return df.mapInArrow(map_batches, schema)


def compress_tuples(tuples: np.ndarray) -> bytes:
    """Compress each field as byte planes, omitting unused high bytes. Ascending fields are delta-encoded."""
    layout, planes = [], []
    for field in tuples:
        is_ascending = bool(np.all(field[1:] >= field[:-1]))
        encoded = np.ascontiguousarray(
            np.diff(field, prepend=0) if is_ascending else field, "<i8"
        )
        byte_width = (int(encoded.view("<u8").max(initial=0)).bit_length() + 7) // 8
        layout.append(2 * byte_width + is_ascending)
        planes += [
            encoded.view(np.uint8)[byte::8].tobytes() for byte in range(byte_width)
        ]
    # Flush a zstd block after each plane so that each gets its own entropy coding tables.
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [struct.pack("<BQ", *tuples.shape), bytes(layout), *blocks, compressor.flush()]
    )


def decompress_tuples(block: pa.Scalar) -> np.ndarray:
    """Decompress a block produced by `compress_tuples`."""
    content = block.as_py()
    num_fields, num_tuples = struct.unpack_from("<BQ", content)
    planes = np.frombuffer(zstandard.decompress(content[9 + num_fields :]), np.uint8)
    tuples = np.zeros((num_fields, num_tuples), "<i8")
    for field, layout in zip(tuples, content[9 : 9 + num_fields]):
        for byte in range(layout // 2):
            field.view(np.uint8)[byte::8], planes = (
                planes[:num_tuples],
                planes[num_tuples:],
            )
        if layout % 2:
            np.cumsum(field, out=field)
    return tuples


def _decompress_blocks(parcels: pa.Table) -> np.ndarray:
    return np.hstack([decompress_tuples(block) for block in parcels["block"]])


def _make_relay(span: int) -> Callable[[pa.Table], pa.Table]:
    def repartition_parcels(parcels: pa.Table) -> pa.Table:
        return _partition_by_destination(
            parcels["part"][0].as_py(),
            parcels["sender"][0].as_py(),
            _decompress_blocks(parcels),
            span,
        )

    return repartition_parcels


def _partition_by_destination(
    part: str, sender: int, keyed_tuples: np.ndarray, span: int
) -> pa.Table:
    if not keyed_tuples.size:
        return _SCHEMA.empty_table()
    partition_ids = keyed_tuples[0] // span
    min_id = int(partition_ids.min())
    partition_ids = (partition_ids - min_id).astype(np.uint16)
    order = np.argsort(partition_ids, kind="stable")
    counts = np.bincount(partition_ids)
    rows = [
        {
            "part": part,
            "to": min_id + offset,
            "sender": sender,
            "block": compress_tuples(keyed_tuples.take(indices, axis=1)),
        }
        for offset, indices in enumerate(np.split(order, np.cumsum(counts)[:-1]))
        if len(indices)
    ]
    return pa.Table.from_pylist(rows, _SCHEMA)
