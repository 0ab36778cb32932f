import pytest

from eventrisk.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def filled(sizes, weights=(1, 2, 3), most=3):
    """Share out all words by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_.remove(s)
    return target


def test_targets_and_copies(spark):
    rows = [(i, "w " * (1 + i % 7), src, "x") for i, src in enumerate(
        ["b"] * 4 + ["a"] * 900 + [None] * 300 + ["é"] * 40 + ["z"] * 2 + ["c"] * 500)]
    rows += [(5000, None, "empty", ""), (5001, "", "empty", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes, targets, taken = {}, {}, {}
    for r in got:
        n = len((r.text or "").split())
        assert r["size"] == n and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + n
        taken[r.source] = taken.get(r.source, 0) + n * r.copies
        targets[r.source] = r.target
    assert {r.source: r.source_size for r in got} == sizes
    assert targets == pytest.approx(filled(sizes))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= max(7, 0.02 * targets[s]), s


def test_same_draws_whatever_the_partitioning(spark):
    rows = [(i, "a b c", f"s{i % 3}", "") for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    take = lambda d: sorted((r.doc_id, r.copies) for r in mixing.mix_sources(d).collect())
    assert take(df) == take(df.repartition(5))


def test_repeats(spark):
    rows = [(1, "x", 2), (2, "y", 0), (3, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, copies long")
    assert sorted(r.doc_id for r in mixing.repeat_documents(df, ["doc_id", "text"]).collect()) == [1, 1, 3]


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
