"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted lists of hashes.

A list of n random values below U takes about log2(U / n) + 1.5 bits per value. The layout is a header, then all
fixed-width remainders, then all unary quotients. Storing the two separately allows vectorized decoding with numpy.
"""

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode the deltas of a non-empty ascending array of non-negative integers. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    width = round(math.log2(max(1.0, math.log(2) * int(values[-1]) / len(values))))
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_bit_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_bit_positions[-1] + 1, np.uint8)
    quotients[stop_bit_positions] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(values), width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(code: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back into the original array."""
    count, width = struct.unpack_from(_HEADER_FORMAT, code)
    bits = np.unpackbits(
        np.frombuffer(code, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
