import hashlib
import math
import random
import re
import zlib
from collections import Counter

from eventrisk.llm import resampling

SCHEMA = "doc_id long, text string, score string, buckets string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hashed(text, n):
    return [zlib.crc32(w.encode()) % n for w in re.findall(resampling.WORD, (text or "").translate(LOWER))]


def expected(docs, target, n, min_words, percent):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(hashed(text, n))
    for text in target:
        t.update(hashed(text, n))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + n) / ((s[b] + 1) * (t.total() + n))))
    rows = []
    for i, text in docs:
        b = hashed(text, n)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, b))
        rows.append((i, len(b), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = able[:percent * len(able) // 100]
    return Counter([(*r, k + 1) for k, r in enumerate(drawn)] + [(*r, None) for r in able[len(drawn):]]
                   + [(*r, None) for r in rows if r[1] < min_words])


def test_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["The", "ÉCOLE", "école", "a1", "x-y", "_z", "ñ", "\x1c", "tail"] + [f"w{k}" for k in range(60)])
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "long " * 50_000), (None, "w1 w2 " * 10), (7, docs[7][1]), (7, docs[7][1])]
    target = ["w1 w2 w3 The " * 9, None, "", "ÉCOLE"]
    got = resampling.resample(spark.createDataFrame([(i, t, "", "") for i, t in docs], SCHEMA),
                              spark.createDataFrame([(t,) for t in target], "text string"), 25, 20, 50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(tuple(r) for r in got.collect()) == expected(docs, target, 50, 20, 25)


def test_draws_no_more_than_asked_of_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b c", "", "")] * 9 + [(6, "a b c", "", "")], SCHEMA)
    got = resampling.resample(docs, docs, 50, 1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    only = resampling.resample(docs, docs.limit(0)).first()
    assert only.n_features == 2 and only["rank"] is None
