"""Shuffle n-grams as compressed packets, which is much smaller and faster than shuffling one row per n-gram.

To shuffle values on their own, pass an n-gram array with zero rows.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from barflow.common.hints import repartition_by_keys
from barflow.llm.ngram_trie import WILDCARD_ID, NgramCounts, is_wide, sum_by_ngram
from barflow.llm.ragged import lengths_to_offsets, find_runs

PACKET_SCHEMA = "address bigint, payload binary"
HEADER_FORMAT = (
    "<IBBB"  # number of n-grams, byte planes, id rows and value rows in the packet
)
NARROW_BYTES, WIDE_MARK = (
    3,
    WILDCARD_ID + 1,
)  # wide ids are replaced by a sentinel and stored after the byte planes
NGRAMS_AT_ONCE = 1 << 19


def encode_packets(
    addresses: np.ndarray, ngrams: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Encode one packet per address. Each field's byte planes are compressed separately, as their statistics differ."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), stable=True
    )
    addresses = addresses[order]
    starts, sizes = find_runs(addresses)
    wide_mask = is_wide(ngrams).take(order, axis=1)
    narrow_ids = np.where(
        wide_mask, WIDE_MARK, ngrams.astype(np.int32).take(order, axis=1)
    )
    cols, rows = np.nonzero(wide_mask.T)
    wide_ids = np.split(
        ngrams[rows, order[cols]].astype("<i8"), np.searchsorted(cols, starts[1:])
    )
    deltas = [_zigzag_delta_encode(row[order], starts) for row in values]
    byte_width = (max(int(row.max(initial=0)) for row in deltas).bit_length() + 7) // 8
    planes = [
        (row >> 8 * byte).astype(np.uint8)
        for byte in range(NARROW_BYTES)
        for row in narrow_ids
    ]
    planes += [
        (row >> 8 * byte).astype(np.uint8)
        for byte in range(byte_width)
        for row in deltas
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, size, ids in zip(starts.tolist(), sizes.tolist(), wide_ids):
        stream = compressor.compressobj(size * len(planes) + ids.nbytes)
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        blocks = [
            stream.compress(plane[start : start + size]) + stream.flush(flush_mode)
            for plane in planes
        ]
        header = struct.pack(HEADER_FORMAT, size, len(planes), len(ngrams), len(values))
        payloads.append(
            b"".join([header, *blocks, stream.compress(ids.tobytes()), stream.flush()])
        )
    return pa.record_batch(
        {"address": addresses[starts], "payload": pa.array(payloads, pa.binary())}
    )


def decode_packets(payloads: Iterable[bytes]) -> Iterator[NgramCounts]:
    """Decode packets, yielding their n-grams and values in batches of bounded size."""
    buffer, size = [], 0
    for payload in payloads:
        buffer.append(payload)
        size += struct.unpack_from(HEADER_FORMAT, payload)[0]
        if size >= NGRAMS_AT_ONCE:
            yield _decode_payloads(buffer)
            buffer, size = [], 0
    if buffer:
        yield _decode_payloads(buffer)


def merge_ngram_counts(
    batches: Iterable[NgramCounts], id_rows: int = 3, number_rows: int = 1
) -> NgramCounts:
    """Merge batches into sorted distinct n-grams, summing their counts."""
    ngrams = np.zeros((id_rows, 0), np.int64)
    totals = np.zeros((number_rows, 0), np.int64)
    for batch_ngrams, batch_counts in batches:
        ngrams = np.hstack([ngrams, batch_ngrams])
        totals = np.hstack([totals, batch_counts])
        ngrams, totals = sum_by_ngram(ngrams, totals)[0]
    return ngrams, totals


def shuffle_by_address(packets: DataFrame, *order: str) -> DataFrame:
    return repartition_by_keys(packets, "address").sortWithinPartitions(
        "address", *order
    )


def apply_per_address(
    shuffled_packets: DataFrame,
    func: Callable[[int, Iterator[bytes]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each address's payloads through `func`, so that no task has to hold them all in memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["address"].to_pylist(), batch["payload"])
        )
        for address, group in groupby(rows, itemgetter(0)):
            yield from func(address, (payload.as_py() for _, payload in group))

    return shuffled_packets.mapInArrow(process_partition, schema)


def _zigzag_delta_encode(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Delta-encode values within each packet, then zigzag-encode them to move the sign to the lowest bit."""
    deltas = np.diff(values, prepend=0)
    deltas[starts] = values[starts]
    return (deltas << 1 ^ deltas >> 63).view(np.uint64)


def _decode_payloads(payloads: list[bytes]) -> NgramCounts:
    headers = (struct.unpack_from(HEADER_FORMAT, payload) for payload in payloads)
    sizes, plane_counts, (id_rows, *_), (number_rows, *_) = zip(*headers)
    decompressor = zstandard.ZstdDecompressor()
    offsets = lengths_to_offsets(sizes)
    wide_ids = []
    planes = np.zeros((NARROW_BYTES * id_rows + 8 * number_rows, offsets[-1]), np.uint8)
    for payload, start, size, n_planes in zip(payloads, offsets, sizes, plane_counts):
        data = decompressor.decompress(payload[struct.calcsize(HEADER_FORMAT) :])
        planes[:n_planes, start : start + size] = np.frombuffer(
            data, np.uint8, n_planes * size
        ).reshape(n_planes, size)
        wide_ids.append(data[n_planes * size :])
    ngrams = np.zeros((id_rows, offsets[-1]), np.int64)
    deltas = np.zeros((number_rows, offsets[-1]), np.uint64)
    for rows, row_planes in zip(
        (ngrams, deltas), np.split(planes, [NARROW_BYTES * id_rows])
    ):
        for plane in np.flatnonzero(row_planes.any(axis=1)).tolist():
            rows[plane % len(rows)] |= row_planes[plane].astype(rows.dtype) << 8 * (
                plane // len(rows)
            )
    ngrams.T[ngrams.T == WIDE_MARK] = np.frombuffer(b"".join(wide_ids), "<i8")
    values = (deltas >> 1 ^ -(deltas & 1)).view(np.int64)
    for packet_values in np.split(values, offsets[1:-1], axis=1):
        np.cumsum(packet_values, axis=1, out=packet_values)
    return ngrams, values
