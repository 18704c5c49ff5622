"""Split bytes into overlapping segments so that identical windows always get the same segment key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash, which depends
only on the window's content. Consecutive windows usually share an anchor and form one segment.
"""

import numpy as np
import pyarrow as pa
import xxhash

from starforge.llm.arrays import mix64, unpack_bytes
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Cap the number of windows per segment, since periodic text has the same anchor throughout.
_MAX_RUN_LENGTH = 1024
_POSITION_MASK = np.uint64((1 << 24) - 1)


def split_segments(
    chunks: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return one row per segment of the ``data`` column, which must total less than 16 MB.

    Each row has the ``anchor``, a content ``digest``, the ``start`` and ``size`` within the chunk,
    and whether the anchor ``recurs`` in the segment. The chunk's other columns are repeated.
    """
    data, row_offsets = unpack_bytes(chunks["data"])
    hashes = _substring_hashes(data, anchor_bytes)
    anchor_positions = _sliding_window_argmin(hashes, window_bytes - anchor_bytes + 1)

    last_window_starts = row_offsets[1:] - window_bytes
    is_boundary = np.concatenate(
        [[True], anchor_positions[1:] != anchor_positions[:-1], [True]]
    )
    is_boundary[row_offsets[:-1]] = is_boundary[last_window_starts + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(row_offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] <= last_window_starts[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchors = hashes[anchor_positions[starts]]

    run_keys = np.stack(
        [anchors.view(np.int64), rows, (starts - row_offsets[rows]) // _MAX_RUN_LENGTH]
    )
    first_in_run = np.flatnonzero(
        np.append(True, (run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0))
    )
    last_in_run = np.append(first_in_run[1:], len(starts)) - 1
    rows = rows[first_in_run]
    starts = starts[first_in_run]
    ends = stops[last_in_run] + window_bytes - 1

    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    digests = [xxhash.xxh3_64_intdigest(content[start:end]) for start, end in spans]
    passthrough = chunks.drop_columns(["data", "n_bytes"]).take(rows)
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns))
        | {
            "anchor": anchors[first_in_run].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "start": (starts - row_offsets[rows]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "recurs": last_in_run > first_in_run,
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining hashes of shorter ones."""
    if length >= 8:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        width = 8
    else:
        hashes, width = data.astype(np.uint64), 1
    hashes = mix64(hashes)
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        width += step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width += step
    return (sort_keys & _POSITION_MASK).view(np.int64)
