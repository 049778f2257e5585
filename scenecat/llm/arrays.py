"""NumPy helpers for hashing, probabilities, flattened ragged arrays and integer compression."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_combine(salt: int, first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine unsigned 64-bit arrays element-wise into salted, order-sensitive hashes."""
    combined = first + np.uint64(salt * int(_MULTIPLIERS[0]) % 2**64)
    for values in others:
        combined *= GOLDEN_RATIO_64
        combined += values
    return mix64(combined)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return np.exp(-np.logaddexp(0, -logits))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list sizes."""
    list_idx = np.repeat(np.arange(len(sizes)), sizes)
    return list_idx, np.arange(len(list_idx)) - sizes_to_offsets(sizes)[list_idx]


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the last axis; an empty list sums to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    result = np.zeros((*values.shape[:-1], len(non_empty)), sums.dtype)
    result[..., non_empty] = sums
    return result


def to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle values (all first bytes, then all second, ...) so small numbers compress well."""
    return values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes()


def from_byte_planes(planes: bytes, dtype: type) -> np.ndarray:
    """Decode the output of ``to_byte_planes`` into a flat array."""
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(dtype().itemsize, -1)
        .T.ravel()
        .view(dtype)
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers as zstd-encoded byte planes, prefixed with the uncompressed length."""
    planes = to_byte_planes(values)
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def decompress_ints(payload: bytes, dtype: type) -> np.ndarray:
    """Decode the output of ``compress_ints`` into a flat array."""
    planes = pa.decompress(
        payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True
    )
    return from_byte_planes(planes, dtype)
