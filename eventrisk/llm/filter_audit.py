"""How document filters overlap: what each removes, depending on which ran before it.

Documents are measured once. What fails a filter is kept as sorted posting
lists, one set of lists for each part and range of document ids. Every
question about orders of filters is then a union or difference of those lists,
whose sizes add up over the ranges, so no order is ever run over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch
from eventrisk.llm.words import let, words

FILTERS = "ABCDE"  # too short, repetitive, many capitals, symbols, copy of an earlier document
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"

_COPY = 1 << FILTERS.index("E")
_LAST = (1 << 63) - 1
_LISTS = ("part string, first_id long, last_id long, documents long, failing array<array<int>>, "
          "good array<int>, toxic array<int>")
_SIZES = "part string, filter long, earlier long, kept long, removed long, good_lost long, toxic_lost long"


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: all but the search for copies."""
    bit = lambda name, fails: F.when(fails, F.lit(1 << FILTERS.index(name))).otherwise(0)
    by_words = let(words(text), lambda w: let(F.size(w), lambda n: bit("A", n < MIN_WORDS) + bit(
        "B", 100 * F.size(F.array_distinct(w)) < MIN_DISTINCT_PERCENT * n)))
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return by_words + bit("C", 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)) + bit("D", F.rlike(text, F.lit(SYMBOLS)))


def failures(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """``part``, ``id``, the bits of all filters that fail, and whether the document is labelled good or toxic.

    A document is a copy unless it has the smallest id of all with its text.
    That id is joined back by id, which spreads evenly however common a text is.
    """
    text = F.coalesce("text", F.lit(""))
    measured = scratch.keep(docs.select(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
        text_failures(text).alias("fails"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))
    firsts = measured.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    yes = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    return measured.join(firsts, ["id", "digest"], "left").join(marks, "id", "left").select(
        "part", "id", (F.col("fails") + F.when(F.col("first"), 0).otherwise(_COPY)).alias("fails"), yes("good"), yes("toxic"))


def posting_lists(failed: DataFrame) -> DataFrame:
    """For each part and range of ids, sorted lists of the documents that fail each filter.

    A list holds places in the range's sorted ids, so repeated ids stay apart.
    Ranges are cut by size, also inside a part that holds most documents.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_pylist()
            ids, fails, good, toxic = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "fails", "good", "toxic"))
            rows, lo = [], 0
            for part, group in groupby(parts):
                hi = lo + sum(1 for _ in group)
                rows.append({"part": part, "first_id": int(ids[lo]), "last_id": int(ids[hi - 1]), "documents": hi - lo,
                             "failing": [np.flatnonzero(fails[lo:hi] >> f & 1) for f in range(len(FILTERS))],
                             "good": np.flatnonzero(good[lo:hi]), "toxic": np.flatnonzero(toxic[lo:hi])})
                lo = hi
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_LISTS)

    return failed.repartitionByRange("part", "id").sortWithinPartitions("part", "id").mapInArrow(build, _LISTS)


_INTS = pa.list_(pa.int32())
_ARROW_LISTS = pa.schema([("part", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("documents", pa.int64()),
                          ("failing", pa.list_(_INTS)), ("good", _INTS), ("toxic", _INTS)])


def _found(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``few`` belongs in ``many``, and whether it is there; each leaps to its place by bisection."""
    at = np.searchsorted(many, few)
    return at, many[np.minimum(at, len(many) - 1)] == few if len(many) else np.zeros(len(few), bool)


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What the sorted list ``a`` holds and ``b`` does not; the shorter list is looked up in the longer."""
    if len(a) <= len(b):
        return a[~_found(a, b)[1]]
    at, there = _found(b, a)
    return np.delete(a, at[there])


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All that two sorted lists hold, sorted."""
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    at, there = _found(few, many)
    return np.insert(many, at[~there], few[~there])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every = range(len(FILTERS))
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            failing = [np.array(x, np.int64) for x in block["failing"]]
            good, toxic = np.array(block["good"], np.int64), np.array(block["toxic"], np.int64)
            gone = {0: np.zeros(0, np.int64)}
            for earlier in range(1, 1 << len(FILTERS)):
                last = earlier.bit_length() - 1
                gone[earlier] = union(gone[earlier - (1 << last)], failing[last])
            for f in every:
                for earlier in (s for s in gone if not s >> f & 1):
                    removed = difference(failing[f], gone[earlier])
                    lost = lambda marked: len(removed) - len(difference(removed, marked))
                    rows.append((block["part"], f, earlier, block["documents"] - len(gone[earlier | 1 << f]),
                                 len(removed), lost(good), lost(toxic)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in _SIZES.split(", ")])


def audit(lists: DataFrame) -> DataFrame:
    """What every step of every order of the filters does to each part, from :func:`posting_lists`.

    One row per ``part``, ``filter_order`` and ``step``: documents ``kept``
    after it and ``removed`` by it, ``redundant`` ones (failing it, but gone
    before), ``unique_fails`` (failing nothing else), the labelled good and
    toxic ones among the removed, and ``shapley``, the filter's removals summed
    over all orders.
    """
    n = len(FILTERS)
    sizes = lists.mapInArrow(_overlaps, _SIZES).groupBy("part", "filter", "earlier").agg(
        *[F.sum(c).alias(c) for c in ("kept", "removed", "good_lost", "toxic_lost")])
    by_number = lambda values, at: F.get(F.array(*[F.lit(v) for v in values]), at.cast("int"))
    others = by_number([(1 << n) - 1 - (1 << f) for f in range(n)], F.col("filter"))
    orders = by_number([factorial(k) * factorial(n - 1 - k) for k in range(n)], F.bit_count("earlier"))
    of_filter = Window.partitionBy("part", "filter")
    removed_when = lambda earlier: F.sum(F.when(F.col("earlier") == earlier, F.col("removed"))).over(of_filter)
    sizes = sizes.withColumns({
        "redundant": removed_when(F.lit(0)) - F.col("removed"), "unique_fails": removed_when(others),
        "shapley": F.sum(F.col("removed") * orders).over(of_filter)})
    steps = [("".join(order), step + 1, FILTERS.index(name), sum(1 << FILTERS.index(x) for x in order[:step]))
             for order in permutations(FILTERS) for step, name in enumerate(order)]
    steps = lists.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, earlier long")
    return sizes.join(F.broadcast(steps), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit` of the five filters over ``docs``, with a part for each source.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. A null
    text counts as empty, a null source as the part ``''``, null ids as the
    greatest. Repeated rows each count, and are no copies of each other, as
    neither id is smaller. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "filter_audit")
    return audit(scratch.keep(posting_lists(scratch.keep(failures(docs, labels, scratch)))))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
