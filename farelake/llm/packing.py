"""Compact binary encodings for large arrays of non-negative integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

# Smallest values that need 2, 3, ... varint bytes, at seven payload bits per byte.
_VARINT_THRESHOLDS = np.array([2 ** (7 * width) for width in range(1, 10)], np.uint64)


def pack(values: np.ndarray) -> bytes:
    """Compress an array's byte planes with Zstandard, omitting unused high-order planes."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into unsigned 64-bit integers."""
    planes = zstandard.ZstdDecompressor().decompressobj().decompress(packed[1:])
    values = np.zeros((len(planes) // packed[0], 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(packed[0], -1)
    ):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode an array as LEB128 rows of the given lengths, vectorized across rows."""
    values = values.astype(np.uint64)
    widths = (
        np.searchsorted(_VARINT_THRESHOLDS, values, side="right").astype(np.uint8) + 1
    )
    varint_bytes = np.empty((len(values), widths.max(initial=0)), np.uint8)
    for byte_index in range(varint_bytes.shape[1]):
        varint_bytes[:, byte_index] = (values >> 7 * byte_index).astype(np.uint8) | 128
    data = varint_bytes[
        np.arange(varint_bytes.shape[1], dtype=np.uint8) < widths[:, None]
    ]
    offsets = _lengths_to_offsets(widths)
    data[offsets[1:] - 1] &= 127
    buffers = [
        None,
        pa.py_buffer(offsets[_lengths_to_offsets(lengths)]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_rows(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_rows` into flattened values and row lengths."""
    rows = rows.cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset :][: len(rows) + 1]
    data = np.frombuffer(rows.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    end_indices = np.flatnonzero(data < 128)
    widths = np.diff(end_indices, prepend=-1)
    values = data[end_indices].astype(np.uint64)
    for lookback in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > lookback)
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - lookback] & 127
        )
    return values, np.diff(np.searchsorted(end_indices, offsets - offsets[0]))


def pack_sorted_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Delta-encode rows, then apply `pack_rows`. Each row must be non-empty and ascending."""
    deltas = np.diff(values, prepend=np.uint64(0))
    row_starts = _lengths_to_offsets(lengths)[:-1]
    deltas[row_starts] = values[row_starts]
    return pack_rows(deltas, lengths)


def unpack_sorted_rows(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_sorted_rows` into flattened values and row lengths."""
    deltas, lengths = unpack_rows(rows)
    prefix_sums = deltas.cumsum()
    row_starts = _lengths_to_offsets(lengths)[:-1]
    return (
        prefix_sums - np.repeat(prefix_sums[row_starts] - deltas[row_starts], lengths),
        lengths,
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum(dtype=np.int64))
