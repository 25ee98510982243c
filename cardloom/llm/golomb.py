"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integers.

An encoded message contains a header, the binary remainders of all deltas, and their unary quotients.
Storing remainders and quotients separately allows vectorized encoding and decoding. Uniformly
distributed values take about log2(mean delta) + 1.5 bits each.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# Header fields: value count and bits per remainder.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ``values``, which must be non-negative and sorted in ascending order."""
    deltas = np.diff(values, prepend=0).astype("<i8")
    bit_width = round(
        math.log2(max(1.0, deltas.sum() / max(1, len(deltas)) * math.log(2)))
    )
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=bit_width, bitorder="little"
    )
    unary_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[unary_lengths.cumsum() - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(message: bytes) -> np.ndarray:
    """Decode a message produced by :func:`encode` into the original values."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        np.int64(1) << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
