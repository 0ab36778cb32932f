import random

import pytest
from pyspark.sql import functions as F

from eventrisk.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, lanes string"


def made(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    return fp.fingerprints(df)


def test_order_insertion_and_deletion(spark):
    a, b, c = "first of all\tthis", "then that, é", "x"
    texts = [f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", a, f"{b}\n{c}", f"{a}\n{a}\n{b}\n{c}", f"{a} \n{b}\n{c}", None, "", "\n"]
    df = made(spark, texts)
    got = {r.doc_id: r.lanes for r in df.collect()}
    assert len(got) == len(texts) and all(len(x) == 72 and min(x) >= 0 for x in got.values())
    assert got[0] == got[1] and got[6] == got[7]
    assert len({tuple(x) for x in got.values()}) == 7
    pairs = df.alias("p").crossJoin(df.alias("q"))
    total = pairs.filter("p.doc_id = 2 and q.doc_id = 3").select(
        fp.combine(F.col("p.lanes"), F.col("q.lanes")), fp.remove(F.col("q.lanes"), F.col("p.lanes"))).first()
    assert total[0] == got[0]
    back = pairs.filter("p.doc_id = 4 and q.doc_id = 2").select(fp.remove(F.col("p.lanes"), F.col("q.lanes"))).first()
    assert back[0] == got[0]


def test_likeness_follows_shared_words(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = []
    for share in (0, 0.25, 0.5, 0.75, 1):
        for _ in range(30):
            one, two = [word() for _ in range(400)], [word() for _ in range(400)]
            keep = int(400 * share)
            texts += [" ".join(one), " ".join(one[:keep] + two[keep:])]
    df = made(spark, texts).select("doc_id", "lanes")
    pairs = df.join(df.select((F.col("doc_id") - 1).alias("doc_id"), F.col("lanes").alias("b")), "doc_id").filter("doc_id % 2 = 0")
    got = {r[0]: r[1] for r in pairs.select("doc_id", fp.likeness(F.col("lanes"), F.col("b"))).collect()}
    for k, share in enumerate((0, 0.25, 0.5, 0.75, 1)):
        values = [got[i] for i in range(60 * k, 60 * k + 60, 2)]
        assert sum(values) / 30 == pytest.approx(share, abs=0.08)
        assert share < 1 or min(values) == 1


def test_long_text_and_empty_table(spark, monkeypatch):
    text = "a b c d e f g\n" * 50
    whole = made(spark, [text]).first().lanes
    monkeypatch.setattr(fp, "_BLOCK", 13)
    assert made(spark, [text]).first().lanes == whole
    assert made(spark, ["x"]).limit(0).count() == 0
    assert fp.fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spark.range(1).select(fp.as_text(F.array(F.lit(255), F.lit(0)))).first()[0] == "000000ff00000000"
