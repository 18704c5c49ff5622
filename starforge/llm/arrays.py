"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ROW_BYTES = 32


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition by ``n_bytes``. A batch exceeds ``target_bytes`` by at most one row."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(batch["n_bytes"].to_numpy() + _ROW_BYTES)
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = target_bytes
            start = end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view and the row offsets of a string or binary array that has no nulls."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the bytes of ``values`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCRAMBLE
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word, and each text's offset into the hashes.

    Words are delimited by the bytes 0x20 and 0x09 to 0x0D, and are read in 8-byte chunks.
    """
    data, row_offsets = unpack_bytes(texts)
    padded = np.concatenate(
        [np.insert(data, row_offsets[:-1], 0x20), np.full(8, 0x20, np.uint8)]
    )
    padded += (padded - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    is_space = (padded == 0x20) | (padded - np.uint8(0x09) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * expand_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_chunks = (
        uint64_view[starts[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(mix64(tail_chunks) + chunk_offsets.astype(np.uint64)),
    )
    return mix64(hashes), np.searchsorted(
        starts, row_offsets + np.arange(len(row_offsets))
    )
