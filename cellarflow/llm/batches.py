"""Split Arrow batches by text size so that task memory does not grow with the batch size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive, non-empty row slices, each exceeding ``target_bytes`` of text by at most one row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column, preserving all rows."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )
