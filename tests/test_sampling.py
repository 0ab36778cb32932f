import hashlib
import math

import pytest
from pyspark.sql import functions as F

from eventrisk.functions.hashing import sample_key
from eventrisk.operators import sampling


def _python_order(ids, purpose, seed=42):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{purpose}:{seed}:{i}".encode()).hexdigest(), i))


@pytest.mark.parametrize("n", [0, 1, 7, 150, 2999, 3000, 5000])
def test_first_n_matches_brute_force_and_partitioning(spark, n):
    ids = list(range(1, 3001))
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    want = set(_python_order(ids, "neg")[:n])
    for parts in (1, 7):
        got = [r.id for r in sampling.first_n(df.repartition(parts), n, sample_key("id", "neg"), "id").collect()]
        assert len(got) == len(set(got)) == min(n, len(ids))
        assert set(got) == want


def test_sample_rows_small_and_large_paths_agree(spark):
    ids = list(range(10, 2010))
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    small = {r.id for r in sampling.sample_rows(df, 500, "id", 42).collect()}
    large = {r.id for r in sampling.first_n(df, 500, sample_key("id", "sample", 42), "id").collect()}
    assert small == large == set(_python_order(ids, "sample")[:500])


def test_more_requested_than_rows_returns_all(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    assert sampling.sample_rows(df, 10).count() == 3


def test_split_partitions_input(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(1, 1001)], "id long, hasfire int")
    split = sampling.train_holdout_split(df, "id", 42, fraction=0.9)
    rows = split.collect()
    train = {r.id for r in rows if r.subset == "train"}
    hold = {r.id for r in rows if r.subset == "holdout"}
    assert len(train) == 900 and len(hold) == 100 and not (train & hold)
    assert train == set(_python_order(range(1, 1001), "split")[:900])
    fixed = sampling.train_holdout_split(df, "id", 42, fraction=None, n=2525)
    assert fixed.filter(F.col("subset") == "holdout").count() == 0


def test_balance_and_case_control_sizes(spark):
    rows = [(i, 1 if i <= 120 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, hasfire int")
    bal = sampling.balance_classes(df)
    counts = dict(bal.groupBy("hasfire").count().collect())
    assert counts == {1: 120, 0: 120}
    train, withheld = sampling.case_control_sample(df, holdout=0.1, ratio=1.5)
    assert withheld.count() == math.ceil(0.1 * 120)
    tc = dict(train.groupBy("hasfire").count().collect())
    assert tc == {1: 108, 0: math.floor(1.5 * 108)}
    want_held = set(_python_order(range(1, 121), "hold")[:12])
    assert {r.id for r in withheld.collect()} == want_held


def test_balancing_reads_its_input_once(spark, scratch, capsys):
    rows = [(i, int(i % 5 == 0)) for i in range(1, 301)]
    spark.createDataFrame(rows, "id long, hasfire int").write.parquet(f"{scratch}/rows")
    capsys.readouterr()
    sampling.balance_classes(spark.read.parquet(f"{scratch}/rows")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_balancing_with_missing_and_repeated_ids(spark):
    rows = [(1, 1), (None, 1), (2, 1), (2, 1), (None, 0), (3, None), (4, 7), *[(i, 0) for i in range(10, 40)], (10, 0)]
    df = spark.createDataFrame(rows, "id long, hasfire int")
    got = sorted(((r.id, r.hasfire) for r in sampling.balance_classes(df).collect()), key=str)
    drawn = _python_order([*range(10, 40), 10, None], "neg")
    cut = [i for i in drawn if i is not None]
    # NULL ids come first in the order, so one of the four draws falls to the row without an id, which is not kept.
    assert got == sorted([(1, 1), (None, 1), (2, 1), (2, 1), *[(i, 0) for i in cut[:3]]], key=str)


@pytest.mark.parametrize("label", [0, 1])
def test_balancing_a_single_class(spark, label):
    df = spark.createDataFrame([(1, label), (2, label)], "id long, hasfire int")
    assert sampling.balance_classes(df).count() == (2 if label else 0)
