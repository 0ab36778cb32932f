import random
import re
from collections import Counter

from eventrisk.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def counts(text):
    text = text or ""
    w = WORD.findall(text)
    runs = Counter(zip(w, w[1:], w[2:]))
    covered = {k for i, r in enumerate(zip(w, w[1:], w[2:])) if runs[r] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b c", "a a a a", "x y z x y z", "é|é\né|é\n\n\n", "a\x0bb\x1cc d"]
    texts += ["".join(rng.choices(["a", "b", "ñ ", " ", "\n", "#", "the ", "c\n"], k=rng.randrange(120))) for _ in range(300)]
    rows = [(i, t, None if i % 5 else "en", f"s{i % 3}", "") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        r = got[i]
        n = counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, t
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_the_group(spark):
    rng = random.Random(4)

    def text(length, tail=""):
        return " ".join("".join(rng.choices("abcdefgh", k=length)) + tail for _ in range(120))

    rows = [(i, text(4), "en", "plain", "") for i in range(200)]
    rows += [(1000 + i, text(4, "|"), "en", "tables", "") for i in range(200)]  # usual in this source
    rows += [(2000, text(4, "|"), "en", "plain", ""), (2001, text(30), "en", "plain", ""),
             (2002, text(4), "en", "small", ""), (2003, text(40), "de", None, "")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, r in got.items() if not r.kept} == {2000, 2001, 2003}
    assert got[2000].failed == ["symbols_per_word"] and got[2001].failed == ["word_length"]


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
