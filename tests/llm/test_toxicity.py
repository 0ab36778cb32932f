"""The insults and texts here are made up for the tests."""
import random

import numpy as np

from eventrisk.llm import toxicity as tx

SCHEMA = "doc_id long, text string, score string, toxic string"


def test_index_finds_the_exact_nearest():
    rng = np.random.default_rng(3)
    dense = rng.poisson(0.15, (500, 40)).astype(float)
    dense[dense.sum(1) == 0, 0] = 1
    idf = rng.uniform(1, 6, 40)
    example, term = np.nonzero(dense)
    index = tx.NearestExamples.build(np.arange(40, dtype=np.uint64), idf, np.arange(500), np.zeros(500), 0.1, term,
                                     example, dense[example, term])
    unit = lambda m: (v := np.where(m > 0, 1 + np.log(np.maximum(m, 1)), 0) * idf) / np.sqrt((v ** 2).sum(-1, keepdims=True))
    for _ in range(200):
        query = rng.poisson(0.2, 40).astype(float)
        terms = np.flatnonzero(query)
        if len(terms):
            cosines = unit(dense) @ unit(query)
            found, got = index.nearest(terms, query[terms])
            assert np.allclose(got, np.sort(cosines[cosines > 0])[::-1][:tx.NEIGHBOURS])
            assert np.allclose(cosines[found], got)


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    insults = [f"insult{k}" for k in range(12)]
    rows, labels = [], []
    for i in range(900):
        toxic = int(i % 6 == 0)
        words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randrange(10, 200))]
        for _ in range(toxic * rng.randrange(2, 6)):
            words[rng.randrange(len(words))] = rng.choice(insults).upper()
        rows.append((i, " ".join(words), "", None))
        labels.append((i, toxic))
    rows += [(2000, None, "", ""), (2001, "", "", ""), (None, "w1", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(3000, 1), (4, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in tx.score_toxicity(docs, tx.fit_examples(docs, known)).collect()}
    assert len(got) == len(rows)
    held_out = [(got[i].score >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert got[2000].score == got[2001].score < 0.1 and got[2000].evidence == []
    assert all(e % 5 for r in got.values() for e in r.evidence)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", "", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in tx.score_toxicity(docs, tx.fit_examples(docs, none)).collect()] == [0.0]
    assert tx.score_toxicity(docs.limit(0), tx.fit_examples(docs.limit(0), none)).count() == 0
