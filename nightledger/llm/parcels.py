"""Pack many small values into a few binary rows to reduce shuffle overhead.

A Spark row costs several times the eight bytes of a hash, so the values that a block sends to one
``bucket`` are shuffled as a single row, a *parcel*. Their owner ids are run-length encoded, then
delta encoded as varints. This keeps a parcel small even when there are so many buckets that two
values with the same owner rarely share one.
"""

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    to_binary_column,
    counts_to_bounds,
    flatten_bytes,
    mix64,
    run_bounds,
)
from nightledger.llm.blocks import Columns

PARCEL_SCHEMA = "bucket int, owners binary, counts binary, contents binary"

# Varints (LEB128) store seven bits per byte, low bits first; the top bit is the continuation flag.
_DIGIT_BITS, _DIGIT, _MORE = 7, 0x7F, 0x80
_VARINT_THRESHOLDS = np.array(
    [0, *(1 << bits for bits in range(7, 64, _DIGIT_BITS))], np.uint64
)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash-partition 64-bit integer keys evenly into ``n_buckets`` buckets."""
    return (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def pack(buckets: np.ndarray, owner_ids: np.ndarray, values: np.ndarray) -> Columns:
    """Pack values into one parcel per distinct bucket. Sorted owner ids compress best."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    owner_ids = owner_ids[order].astype(np.int64)
    parcel_bounds = run_bounds(buckets)
    owner_bounds = run_bounds(buckets, owner_ids)
    parcel_run_bounds = np.searchsorted(owner_bounds, parcel_bounds)
    deltas = np.diff(owner_ids[owner_bounds[:-1]], prepend=0)
    deltas[parcel_run_bounds[:-1]] = owner_ids[parcel_bounds[:-1]]
    return {
        "bucket": buckets[parcel_bounds[:-1]],
        "owners": _encode_varints(deltas, parcel_run_bounds),
        "counts": _encode_varints(np.diff(owner_bounds), parcel_run_bounds),
        "contents": to_binary_column(values[order], parcel_bounds),
    }


def unpack(parcels: pa.Table, dtype: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """Decode all parcels into flat arrays of owner ids and values."""
    (deltas, parcel_run_bounds), (run_lengths, _) = _decode_varints(
        parcels["owners"]
    ), _decode_varints(parcels["counts"])
    prefix_sums = counts_to_bounds(deltas)
    owner_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[parcel_run_bounds[:-1]], np.diff(parcel_run_bounds)
    )
    return np.repeat(owner_ids, run_lengths), flatten_bytes(parcels["contents"])[
        0
    ].view(dtype)


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode lists of signed 64-bit integers as ZigZag varints (sign in the lowest bit)."""
    remaining = (values << 1 ^ values >> 63).view(np.uint64)
    offsets = counts_to_bounds(np.searchsorted(_VARINT_THRESHOLDS, remaining, "right"))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > _DIGIT
        data[positions] = remaining.astype(np.uint8) & _DIGIT | has_more * np.uint8(
            _MORE
        )
        remaining = remaining[has_more] >> _DIGIT_BITS
        positions = positions[has_more] + 1
    return to_binary_column(data, offsets[bounds])


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_encode_varints` into values and list bounds."""
    data, byte_bounds = flatten_bytes(column)
    offsets = np.flatnonzero(np.append(True, data < _MORE))
    starts = offsets[:-1]
    pending = np.flatnonzero(np.diff(offsets) > 1)
    byte_index = 1
    zigzag = (data[starts] & _DIGIT).astype(np.uint64)
    while len(pending):
        next_bytes = data[starts[pending] + byte_index]
        zigzag[pending] |= (next_bytes & _DIGIT).astype(
            np.uint64
        ) << _DIGIT_BITS * byte_index
        pending = pending[next_bytes >= _MORE]
        byte_index = byte_index + 1
    signed = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    return signed, np.searchsorted(offsets, byte_bounds)
