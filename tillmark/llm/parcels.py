"""Serialize integer arrays into one compressed binary value so that a shuffle row can hold thousands of counts."""

import io

import numpy as np
import zstandard

_WIDE = np.uint32(0xFFFFFFFF)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress integer arrays.

    Values are split into byte planes, which compresses small values well. The few that overflow the 32-bit encoding
    are stored separately.
    """
    sections = []
    for values in arrays:
        values = values.astype("<u8", copy=False)
        clamped = np.minimum(values, _WIDE).astype("<u4")
        overflow = values[values >= _WIDE]
        sections += [
            np.array([len(clamped), len(overflow)], "<u8"),
            *clamped.view(np.uint8).reshape(-1, 4).T,
            overflow,
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(section.nbytes for section in sections)
    )
    blocks = [
        compressor.compress(section.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for section in sections
    ]
    return b"".join(blocks) + compressor.flush()


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into int64 arrays."""
    stream = io.BytesIO(zstandard.decompress(payload))
    arrays = []
    while header := stream.read(16):
        count, overflow_count = np.frombuffer(header, "<u8").tolist()
        clamped = (
            np.column_stack(
                [np.frombuffer(stream.read(count), np.uint8) for _ in range(4)]
            )
            .view("<u4")
            .ravel()
        )
        values = clamped.astype(np.int64)
        if overflow_count:
            values[clamped == _WIDE] = np.frombuffer(
                stream.read(8 * overflow_count), "<i8"
            )
        arrays.append(values)
    return arrays
