"""Delta and varint encoding of sorted integer arrays, to reduce shuffle size.

Each value is stored as the delta from the previous one, in as many 7-bit groups as needed, least
significant first. The high bit is set on every byte of a value except the first. A prefix of an
array therefore encodes to a prefix of its bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)


def with_packed(df: DataFrame, array_col: str) -> DataFrame:
    """Add an array column's encoded bytes as ``packed`` and its values' byte offsets as ``starts``.

    Arrays must be sorted in ascending order and contain no nulls or negative values.
    """

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, starts = pack(batch[array_col])
            yield batch.append_column("packed", packed).append_column("starts", starts)

    packed_schema = StructType.fromDDL("packed binary, starts array<int>")
    return df.mapInArrow(add_columns, StructType([*df.schema, *packed_schema]))


def pack(arrays: pa.ListArray) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return each array's encoded bytes and the byte offset of each value within them."""
    values = arrays.flatten().to_numpy()
    lengths = np.diff(arrays.offsets)
    bounds = _prefix_sums(lengths)
    deltas = np.diff(values, prepend=0)
    first_idx = bounds[:-1][lengths > 0]
    deltas[first_idx] = values[first_idx]

    widths = np.searchsorted(128 ** np.arange(1, 9), deltas, side="right") + 1
    starts = _prefix_sums(widths)
    byte_idx = np.arange(starts[-1]) - np.repeat(starts[:-1], widths)
    encoded = ((np.repeat(deltas, widths) >> (7 * byte_idx)) & 127) + 128 * (
        byte_idx > 0
    )

    offsets = starts[bounds].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded.astype(np.uint8))]
    relative_starts = (starts[:-1] - np.repeat(offsets[:-1], lengths)).astype(np.int32)
    return (
        pa.Array.from_buffers(pa.binary(), len(arrays), buffers),
        pa.ListArray.from_arrays(bounds.astype(np.int32), relative_starts),
    )


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed arrays, returning the flattened values and the length of each array."""
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    encoded = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]

    starts = np.flatnonzero(encoded < 128)
    widths = np.diff(starts, append=len(encoded))
    deltas = encoded[starts].astype(np.int64)
    for byte_idx in range(1, widths.max(initial=0)):
        idx = np.flatnonzero(widths > byte_idx)
        deltas[idx] += (encoded[starts[idx] + byte_idx] & 127).astype(np.int64) << (
            7 * byte_idx
        )

    bounds = np.searchsorted(starts, offsets - offsets[0])
    running_totals = _prefix_sums(deltas)
    lengths = np.diff(bounds)
    return running_totals[1:] - np.repeat(running_totals[bounds[:-1]], lengths), lengths


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
