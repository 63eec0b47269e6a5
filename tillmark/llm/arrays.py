"""NumPy helpers for hashing and ragged arrays."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer, using its published constants."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each segment into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def sum_rows(table: np.ndarray, indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``table[indices]`` over each consecutive segment of ``indices``, batching segments of equal length."""
    sums = np.zeros((len(lengths), table.shape[1]), table.dtype)
    starts = lengths_to_offsets(lengths)
    order = np.argsort(lengths, kind="stable")
    for batch in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(batch):
            sums[batch] = table.take(
                indices[starts[batch] + np.arange(lengths[batch[0]])[:, None]], axis=0
            ).sum(axis=0)
    return sums


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` is the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
