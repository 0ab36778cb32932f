import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventrisk.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é\t\n\x0b\x1c ,", max_size=30)), max_size=8)


def spelled(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(words.WORD, text)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_hashes_match_words(texts):
    hashes, bounds = words.hashed_words(pa.array(texts, pa.string()))
    expected = [spelled(t) for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in expected]
    by_word = {}
    for h, w in zip(hashes.tolist(), [w for ws in expected for w in ws]):
        assert by_word.setdefault(w, h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_hash_ignores_place_slice_and_batch(monkeypatch):
    long = "x" * 5000
    texts = pa.array([f"one {long} two", None, "", f"{long}", "Two one"])
    whole, _ = words.hashed_words(texts)
    sliced, _ = words.hashed_words(texts.slice(3))
    assert whole[1] == sliced[0] and whole[2] == sliced[1] and whole[0] == sliced[2]
    monkeypatch.setattr(words, "_SPAN", 6000)
    assert words.hashed_words(texts)[0].tolist() == whole.tolist()


def test_long_word_is_hashed_alone(monkeypatch):
    monkeypatch.setattr(words, "_SPAN", 10)
    hashes, bounds = words.hashed_words(pa.array(["a " + "Q" * 50 + " b", "q" * 50]))
    assert bounds.tolist() == [0, 3, 4] and hashes[1] == hashes[3]


@settings(max_examples=100, deadline=None)
@given(TEXTS, st.integers(2, 5))
def test_shingles(texts, size):
    hashes, bounds = words.hashed_words(pa.array(texts, pa.string()))
    got, at = words.shingles(hashes, bounds, size)
    runs = []
    for t in texts:
        w = spelled(t)
        runs.append([tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))] if w else [])
    assert np.diff(at).tolist() == [len(r) for r in runs]
    flat = [r for rs in runs for r in rs]
    assert len(set(zip(flat, got.tolist()))) == len(set(flat)) == len(set(got.tolist()))


def test_slices_cover_all_rows(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = pa.array(["abc", "x" * 50, None, "", "defghi", "jklmnop"])
    cuts = list(words.slices(texts))
    assert cuts[0][0] == 0 and cuts[-1][1] == 6
    assert all(a[1] == b[0] for a, b in zip(cuts, cuts[1:]))


def test_counts_and_folds(spark):
    df = spark.createDataFrame([(1, "a  b\n c"), (2, None), (3, "")], "doc_id long, text string")
    from pyspark.sql import functions as F
    import zlib
    got = df.select("doc_id", words.n_words(F.col("text")), F.size(words.words(F.col("text"))),
                    words.in_fold(F.col("doc_id"), 1)).collect()
    assert [tuple(r) for r in got] == [
        (i, n, n, zlib.crc32(str(i).encode()) % 5 == 1) for i, n in ((1, 3), (2, 0), (3, 0))]
