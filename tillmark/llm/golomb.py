"""Golomb coding of sorted integers, with a power of two as the divisor (a Rice code)."""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative integers in about ``log2(mean delta) + 1.5`` bits each.

    Each delta is split into a fixed-width remainder and a unary quotient. All remainders are stored first.
    """
    deltas = np.diff(values.astype(np.int64), prepend=0)
    width = (
        max(0, (int(values[-1]) // len(values)).bit_length() - 1) if len(values) else 0
    )
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), 1, width, "little"
    )
    end_offsets = np.cumsum((deltas >> width) + 1)
    unary = np.zeros(end_offsets.max(initial=0), np.uint8)
    unary[end_offsets - 1] = 1
    return (
        _HEADER.pack(len(values), width)
        + np.packbits(np.concatenate([remainders.ravel(), unary])).tobytes()
    )


def decode_sorted(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode_sorted`` back into the original integers."""
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8)[_HEADER.size :])
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded, axis=1, bitorder="little").view("<i8").ravel()
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
