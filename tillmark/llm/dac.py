"""Store token ids as directly addressable codes (DACs), so any token can be read without decoding its neighbours.

Each id is coded by its position in descending frequency order, and each code is split into one-byte chunks. Level 0
holds every token's first chunk, level 1 the second chunk of those that have one, and so on. Each level has a
continuation bitmap marking the tokens with another chunk, and a rank directory with the cumulative popcount at every
512th bit. The number of set bits before a token is its index in the next level.
See Brisaboa, Ladra and Navarro (2013), "DACs: Bringing Direct Access to Variable-Length Codes".

Layout, little-endian::

    "TMDAC001", documents u64, symbols u64, levels u32, bytes per id u32
    chunks per level u64[levels], token id of each code [symbols]
    doc_id i64[documents], token offsets i64[documents + 1]
    per level: chunks u8[n]; except in the last, bitmap u8[(n + 7) // 8] and rank directory u32[n // 512 + 1]
"""

import struct
from functools import cached_property
from typing import BinaryIO, NamedTuple

import numpy as np

from tillmark.llm.arrays import lengths_to_offsets

_MAGIC = b"TMDAC001"
_HEADER = struct.Struct("<8sQQII")
_RANK_BITS = 512


def write_dac(
    file: BinaryIO, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write documents in DAC format, given their token counts and concatenated token ids."""
    counts = np.bincount(token_ids, minlength=1)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    code_by_id = np.zeros(len(counts), np.min_scalar_type(len(symbols) | 0x100))
    code_by_id[symbols] = np.arange(len(symbols))

    remaining = code_by_id[token_ids]
    level_sizes = []
    sections = []
    while True:
        level_sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_chunk = remaining > 0xFF
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        blocks = bitmap[: len(remaining) // _RANK_BITS * _RANK_BITS // 8].reshape(
            -1, _RANK_BITS // 8
        )
        sections += [
            bitmap,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        ]
        remaining = remaining.compress(has_next_chunk) >> 8

    symbols = symbols.astype(np.min_scalar_type(len(counts) - 1).newbyteorder("<"))
    file.write(
        _HEADER.pack(
            _MAGIC, len(doc_ids), len(symbols), len(level_sizes), symbols.itemsize
        )
    )
    tables = (
        np.array(level_sizes, "<u8"),
        symbols,
        doc_ids.astype("<i8"),
        lengths_to_offsets(lengths).astype("<i8"),
    )
    for section in (*tables, *sections):
        file.write(section.tobytes())


class _LevelOffsets(NamedTuple):
    """Byte offsets of a level's sections within the file."""

    chunks: int
    bitmap: int
    directory: int


class DacReader:
    """Random-access reader for a seekable file written by ``write_dac``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        magic, self._documents, num_symbols, num_levels, id_width = _HEADER.unpack(
            self._read(0, "u1", _HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        level_sizes = self._read(_HEADER.size, "<u8", num_levels).tolist()
        self._symbols = self._read(
            _HEADER.size + 8 * num_levels, f"<u{id_width}", num_symbols
        ).astype("<u4")
        self._tables = _HEADER.size + 8 * num_levels + id_width * num_symbols
        self._length, self._levels = level_sizes[0], []
        offset = self._tables + 8 * (2 * self._documents + 1)
        for size in level_sizes:
            self._levels.append(
                _LevelOffsets(offset, offset + size, offset + size + (size + 7) // 8)
            )
            offset = self._levels[-1].directory + 4 * (size // _RANK_BITS + 1)

    @cached_property
    def doc_ids(self) -> np.ndarray:
        """The document ids in file order."""
        return self._read(self._tables, "<i8", self._documents)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The offset of each document's first token, followed by the total token count."""
        return self._read(
            self._tables + 8 * self._documents, "<i8", self._documents + 1
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.tokens(position, position + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``. The read overhead is at most 68 bytes per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"tokens {start} to {stop} are not within {len(self)}")
        return self._symbols.take(self._numbers(0, int(start), int(stop - start)))

    def _numbers(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        codes = self._read(level.chunks + start, "u1", count).astype(np.int64)
        if count and depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _RANK_BITS)
            bitmap = self._read(
                level.bitmap + block * _RANK_BITS // 8,
                "u1",
                (bit_offset + count + 7) // 8,
            )
            bits = np.unpackbits(
                bitmap, count=bit_offset + count, bitorder="little"
            ).view(bool)
            rank = int(self._read(level.directory + 4 * block, "<u4", 1)[0]) + int(
                np.count_nonzero(bits[:bit_offset])
            )
            continued_indices = np.flatnonzero(bits[bit_offset:])
            codes[continued_indices] |= (
                self._numbers(depth + 1, rank, len(continued_indices)) << 8
            )
        return codes

    def _read(self, offset: int, dtype: str, count: int) -> np.ndarray:
        self._file.seek(offset)
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )
