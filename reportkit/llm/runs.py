"""Rows of one key at a time, from Arrow batches sorted by that key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield a table for each run of equal ``keys`` (columns of whole numbers without
    nulls), also where a run continues in the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if waiting and any(waiting[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        begin = 0
        for cut in cuts:
            waiting.append(batch.slice(begin, cut - begin))
            yield pa.Table.from_batches(waiting)
            waiting, begin = [], cut
        waiting.append(batch.slice(begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def searches(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Pair the candidates of each key with its queries, a block of queries at a time.

    Rows are sorted by ``keys`` and ``block``: block 0 holds the candidates.
    Keys without candidates or without queries yield nothing.
    """
    candidates, owner = None, None
    for run in key_runs(batches, [*keys, "block"]):
        key = tuple(run[k][0].as_py() for k in keys)
        if run["block"][0].as_py() == 0:
            candidates, owner = run, key
        elif key == owner:
            yield candidates, run
