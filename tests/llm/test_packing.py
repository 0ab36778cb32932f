import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventrisk.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "It's the DOG'S 3rd day_off, 1984!", "a\x1cb", "naïve ŒUVRE Straße İstanbul", "x y",
             "<|endoftext|> a<|startoftext|>b", "ΣΑΣ日本 word", "été ́a", "don't!!! ...we'll'd", "½ ² a²b"]


def test_word_tokenizer_equals_the_full_encoder():
    full, fast = Tokenizer.from_file(VOCABULARY), packing.WordTokenizer(VOCABULARY)
    rng = random.Random(5)
    letters = "aZé'_-.,!5sdtß \n\t|<>ΣИ́"
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices(letters, k=40)) for _ in range(500)]
    for text, ids in zip(texts * 2, fast(pa.array(texts * 2))):
        assert np.frombuffer(ids, "<u4").tolist() == full.encode(text, add_special_tokens=False).ids, text


def test_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(1)
    for _ in range(300):
        packer = packing.WindowPacker(12)
        packer.counts[1:12] = rng.integers(0, 4, 11)
        size = int(rng.integers(1, 13))

        def cost(level):
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 12
            return int((after[1:12] ** 2).sum())

        options = [h for h in range(0, 12 - size + 1) if h == 0 or packer.counts[h]]
        assert cost(packer.level_for(size)) == min(map(cost, options))


@pytest.mark.parametrize("window", [8, 64])
def test_pieces_rebuild_every_document(spark, window):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choices(["tree", "of", "burning"], k=rng.randrange(200))) for _ in range(60)]
    rows = [(i, "x", t) for i, t in enumerate(texts)] + [(0, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, offset string, text string").repartition(3)
    pieces = packing.pack_documents(docs, VOCABULARY, window).collect()
    full = Tokenizer.from_file(VOCABULARY)
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append(p)
    assert len(by_doc.pop(0)) == 2
    for doc, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in parts), "<u4").tolist()
        assert ids == full.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_window.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts) <= window
    assert sum(sum(p.length for p in w) < window for w in by_window.values()) <= 3  # one a task


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
