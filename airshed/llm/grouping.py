"""Walk the groups of a sorted partition, batch by batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield each run of rows with equal integer ``keys``; only the open run is held over."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        columns = np.stack([table.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), table.num_rows]
        if held and tuple(columns[:, 0]) != last:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        for start, stop in zip(bounds[:-2], bounds[1:-1], strict=True):
            yield pa.concat_tables([*held, table.slice(start, stop - start)]).combine_chunks()
            held = []
        held.append(table.slice(bounds[-2]))
        last = tuple(columns[:, -1])
    if held:
        yield pa.concat_tables(held).combine_chunks()
