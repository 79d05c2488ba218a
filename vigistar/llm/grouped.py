"""Walk a sorted partition in pieces that never cut a group of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS = 500_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = ROWS) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows with all rows of each key; the input must be sorted by ``key``."""
    waiting, n = [], 0
    for batch in (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows)):
        waiting.append(batch)
        n += batch.num_rows
        if n >= rows and batch[key][0] != batch[key][batch.num_rows - 1]:
            keys = batch[key].to_numpy(zero_copy_only=False)
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            waiting[-1] = batch.slice(0, cut)
            yield pa.Table.from_batches(waiting)
            waiting, n = [batch.slice(cut)], batch.num_rows - cut
    if waiting:
        yield pa.Table.from_batches(waiting)
