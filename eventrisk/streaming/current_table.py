"""A stored table with one row per key, the newest, that micro-batches keep current.

A batch only appends its own newest rows, so it writes about its own size. Readers
pick the newest version of each key over all parts. Every so many batches the
parts are merged into one new state, which later reads start from.

Parts are folders named for their batch and count once complete, so a batch that
is repeated after a failure changes nothing.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.sources.store import list_names, path_exists, remove_folder


class Part(NamedTuple):
    path: str
    kind: str    # "batch", or "state" for all batches up to and including its own
    batch: int


class CurrentTable:
    """The table under ``path``: the row with the greatest ``order`` columns for each value of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order: list[str],
                 merge_after: int = 16):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.merge_after = keys, order, merge_after
        self._made: list[Part] = []

    def newest(self, rows: DataFrame) -> DataFrame:
        """One row per key; older versions are dropped before the shuffle."""
        others = [c for c in self.schema.fieldNames() if c not in self.keys]
        best = F.max_by(F.struct(*others), F.struct(*self.order)).alias("_row")
        return rows.groupBy(*self.keys).agg(best).select(
            *[F.col(c) if c in self.keys else F.col("_row")[c].alias(c) for c in self.schema.fieldNames()])

    def _parts(self) -> tuple[Part | None, list[Part]]:
        """The last merged state and the batches after it, each once."""
        complete = {}
        for name in sorted(list_names(self.spark, self.path)):
            kind, _, rest = name.partition("-")
            if kind in ("batch", "state") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                part = Part(f"{self.path}/{name}", kind, int(rest.split("-")[0]))
                complete.setdefault((kind, part.batch), part)
        state = max((p for p in complete.values() if p.kind == "state"), key=lambda p: p.batch, default=None)
        return state, [p for p in complete.values() if p.kind == "batch" and (state is None or p.batch > state.batch)]

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        part = Part(f"{self.path}/{kind}-{batch:012d}-{uuid.uuid4().hex[:8]}", kind, batch)
        rows.write.parquet(part.path)
        self._made.append(part)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Take in a batch. Batches are numbered upwards; one that is already in changes nothing."""
        state, batches = self._parts()
        if (state is not None and batch <= state.batch) or any(p.batch == batch for p in batches):
            return
        self._write(self.newest(rows), "batch", batch)
        if len(batches) + 1 >= self.merge_after:
            self._write(self.read(), "state", batch)
            # Readers may still be on the state before; older parts are needed by none.
            for part in [p for p in self._made if state is not None and (p.batch, p.kind) < (state.batch, state.kind)]:
                remove_folder(self.spark, part.path)
                self._made.remove(part)

    def read(self) -> DataFrame:
        """The current rows."""
        state, batches = self._parts()
        paths = [p.path for p in ([state] if state else []) + batches]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return self.newest(rows) if batches else rows
