"""Exact-size, reproducible samples and splits.

Rows are ordered by a seeded MD5 key (then id), and a sample of size n is the
first n rows of that order. ``orderBy().limit(n)`` would end in one task for a
large n. Instead the n-th (key, id) is found with two small jobs and every row
is then kept or not by comparing with it:

1. count rows per bucket of the key's first four hex digits (65,536 buckets,
   nearly equal in size because MD5 is uniform) and find, with a running sum
   over those counts, the bucket that holds the n-th row;
2. order only that bucket's rows (about rows / 65,536) to read the n-th key.

No data row is shuffled; the membership test is a plain comparison.
Different purposes use different salts (``neg``, ``split``, ``hold``, ...), so
a balanced sample and its train/holdout split are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.functions.hashing import key_bucket, sample_key

BUCKET_HEX_DIGITS = 4


def nth_key(df: DataFrame, n: int, key: Column, id_col: str) -> tuple[str, int] | None:
    """The n-th smallest (key, id) of ``df`` (1-based), or None when n exceeds the rows."""
    keyed = df.select(key.alias("_key"), F.col(id_col).alias("_id"))
    keyed = keyed.withColumn("_bucket", key_bucket(F.col("_key"), BUCKET_HEX_DIGITS))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    # At most 16^4 rows: a bounded table, so a single ordered window is cheap.
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (counts.withColumn("_through", F.sum("_cnt").over(upto))
           .filter(F.col("_through") >= F.lit(int(n))).orderBy("_bucket").limit(1).first())
    if hit is None:
        return None
    offset = int(n) - (int(hit["_through"]) - int(hit["_cnt"])) - 1
    row = (keyed.filter(F.col("_bucket") == F.lit(int(hit["_bucket"])))
           .orderBy("_key", "_id").offset(offset).limit(1).first())
    return row["_key"], row["_id"]


def flag_first_n(df: DataFrame, n: int, key: Column, id_col: str, flag: str,
                 among: Column | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row is among the first ``n`` by (key, id).

    Every row is kept. Exactly ``min(n, rows)`` rows are flagged when ids are
    unique, whatever the partitioning or input order. Only rows where ``among``
    holds are counted and flagged.
    """
    if n <= 0:
        return df.withColumn(flag, F.lit(False))
    among = F.lit(True) if among is None else among
    cut = nth_key(df.filter(among), n, key, id_col)
    if cut is None:
        return df.withColumn(flag, among)
    k, i = cut
    within = (key < F.lit(k)) | ((key == F.lit(k)) & (F.col(id_col) <= F.lit(i)))
    return df.withColumn(flag, among & within)


def first_n(df: DataFrame, n: int, key: Column, id_col: str, among: Column | None = None) -> DataFrame:
    """The first ``min(n, rows)`` rows by (key, id) of those where ``among`` holds, and all other rows."""
    among = F.lit(True) if among is None else among
    return flag_first_n(df, n, key, id_col, "_take", among).filter(~among | F.col("_take")).drop("_take")


def sample_rows(df: DataFrame, n: int, id_col: str = "id", seed: int = 42,
                purpose: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducible by seed."""
    return first_n(df, n, sample_key(id_col, purpose, seed), id_col)


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (a tiny aggregate brought to the driver)."""
    return {int(r[label]): int(r["n"]) for r in
            df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect() if r[label] is not None}


def balance_classes(df: DataFrame, label: str = "hasfire", id_col: str = "id", seed: int = 42,
                    counts: dict[int, int] | None = None) -> DataFrame:
    """Every positive row plus ``min(P, N)`` negatives drawn by the ``neg`` key, in one scan of ``df``."""
    counts = counts if counts is not None else class_counts(df, label)
    take = min(counts.get(1, 0), counts.get(0, 0))
    return first_n(df.filter(F.col(label).isin(0, 1)), take, sample_key(id_col, "neg", seed), id_col,
                   among=F.col(label) == 0)


def train_holdout_split(df: DataFrame, id_col: str = "id", seed: int = 42,
                        fraction: float | None = 0.9, n: int | None = None,
                        size: int | None = None, subset_col: str = "subset") -> DataFrame:
    """Label each row ``train`` or ``holdout``; not stratified.

    The first ``floor(fraction * rows)`` rows -- or ``min(n, rows)`` when a
    count is given -- in ``split`` key order are ``train``.
    """
    size = size if size is not None else df.count()
    take = min(int(n), size) if n is not None else int(math.floor(fraction * size))
    flagged = flag_first_n(df, take, sample_key(id_col, "split", seed), id_col, "_train")
    return flagged.withColumn(
        subset_col, F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("holdout"))).drop("_train")


def case_control_sample(df: DataFrame, label: str = "hasfire", id_col: str = "id", seed: int = 42,
                        holdout: float = 0.1, ratio: float = 1.5,
                        counts: dict[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Withhold a share of positives first, then draw ``ratio`` negatives per kept positive.

    Returns ``(training rows, withheld positives)``. The first
    ``ceil(holdout * P)`` positives by the ``hold`` key are withheld; the first
    ``min(N, floor(ratio * retained))`` negatives by the ``neg`` key are drawn.
    """
    counts = counts if counts is not None else class_counts(df, label)
    p, neg_n = counts.get(1, 0), counts.get(0, 0)
    withheld_n = int(math.ceil(holdout * p))
    positives = flag_first_n(df.filter(F.col(label) == 1), withheld_n,
                             sample_key(id_col, "hold", seed), id_col, "_withheld")
    withheld = positives.filter(F.col("_withheld")).drop("_withheld")
    retained = positives.filter(~F.col("_withheld")).drop("_withheld")
    take = min(neg_n, int(math.floor(ratio * (p - withheld_n))))
    drawn = first_n(df.filter(F.col(label) == 0), take, sample_key(id_col, "neg", seed), id_col)
    return retained.unionByName(drawn), withheld
