"""The k-th smallest value of a column, found without sorting the table.

Each pass splits the remaining values at a pivot and finds the median of either
side, piece by piece. The weighted median of the chosen side's medians is the
next pivot: at least a quarter of what remains lies on either side of it, so
every pass discards a guaranteed fraction. Only medians and counts reach the
driver, one of each for ``PIECE`` values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch

PIECE = 1 << 20      # values whose median is found at once
REWRITE = 16         # remaining values are stored anew once they are this many times fewer

_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_SPLIT = "below long, below_median long, equal long, above long, above_median long"


def weighted_median(values: list[int], weights: list[int]) -> int:
    """The smallest value at which half of the total weight is reached."""
    order = np.argsort(np.array(values, np.int64), kind="stable")
    reached = np.cumsum(np.array(weights, np.int64)[order])
    return values[order[int(np.searchsorted(2 * reached, reached[-1]))]]


def _median(values: np.ndarray) -> int:
    middle = (len(values) - 1) // 2
    return int(np.partition(values, middle)[middle]) if len(values) else 0


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    held, n = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False))
        n += len(batch)
        if n >= PIECE:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def _split_at(values: DataFrame, pivot: int) -> list:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            below, above = piece[piece < pivot], piece[piece > pivot]
            yield pa.RecordBatch.from_pylist([{
                "below": len(below), "below_median": _median(below), "equal": len(piece) - len(below) - len(above),
                "above": len(above), "above_median": _median(above)}])

    return values.mapInArrow(split, _SPLIT).collect()


def kth_smallest(values: DataFrame, k: int, scratch: Scratch) -> tuple[int, int]:
    """The ``k``-th smallest value (from 1) of a table's only column, and how many values are smaller.

    The column holds longs and no nulls; repeats count. ``k`` must be between 1
    and the number of rows.
    """
    name = values.columns[0]
    low, high, before, pivot = _LEAST, _MOST, 0, _MOST
    stored = None
    while True:
        parts = _split_at(values.filter(F.col(name).between(low, high)), pivot)
        below, equal, above = (sum(p[c] for p in parts) for c in ("below", "equal", "above"))
        if k > below + equal and not above:
            raise ValueError(f"there is no value number {k} among {before + below + equal}")
        if below < k <= below + equal:
            return pivot, before + below
        side, remaining = ("below", below) if k <= below else ("above", above)
        if side == "below":
            high = pivot - 1
        else:
            low, before, k = pivot + 1, before + below + equal, k - below - equal
        some = [p for p in parts if p[side]]
        pivot = weighted_median([p[f"{side}_median"] for p in some], [p[side] for p in some])
        stored = stored or remaining
        if remaining * REWRITE < stored:
            values, stored = scratch.keep(values.filter(F.col(name).between(low, high))), remaining
