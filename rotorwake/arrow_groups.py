"""Group rows within a task that receives Arrow batches.

`applyInArrow` calls Python once per group, and that overhead outweighs the work for a flight of a few
hundred rows. Sorting each partition by the group keys and slicing its batches here avoids it.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so that no group spans batches. The input must be sorted by `keys`, which must be non-null.

    Yields `(batch, offsets)`, where group i is `batch[offsets[i]:offsets[i + 1]]`. Each group is buffered
    in memory, so the caller must bound its size.
    """
    pending_batches, pending_key = [], None
    for batch in filter(len, batches):
        pending_batches.append(batch)
        last_key = [batch[key][-1] for key in keys]
        if last_key != pending_key:
            combined = pa.concat_batches(pending_batches)
            group_starts = _find_group_starts(combined, keys)
            if len(group_starts) > 1:
                yield combined[: group_starts[-1]], group_starts
            pending_batches = [combined[group_starts[-1] :]]
            pending_key = last_key
    if pending_batches:
        combined = pa.concat_batches(pending_batches)
        yield combined, np.array([0, len(combined)])
