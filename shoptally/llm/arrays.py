"""NumPy helpers for ragged arrays, stored as flat values plus ``offsets`` that delimit segments."""

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** num_bits`` entries."""
    return (hashes >> (64 - num_bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort ``(row, value)`` pairs. Both must be below ``2 ** 31``."""
    pairs = np.sort(rows << 32 | values)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from byte offsets and a data buffer."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
