"""Golomb coding of sorted integers, with a power of two as the divisor (a Rice code)."""

import math
import struct

import numpy as np

# The header stores the number of values and the bit width of each remainder.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode the deltas of a non-empty array of ascending, non-negative values.

    All remainders are stored before all unary quotients so that both can be vectorized.
    """
    deltas = np.diff(values, prepend=0).astype("<i8")
    width = round(math.log2(max(deltas.mean() * math.log(2), 1)))
    delta_bytes = deltas.view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, bitorder="little")[:, :width]
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(deltas), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original values."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainder_bits = np.zeros((count, 64), np.uint8)
    remainder_bits[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(remainder_bits, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) | remainders)
