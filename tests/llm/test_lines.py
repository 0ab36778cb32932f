import random
from collections import defaultdict

from eventrisk.llm import lines

SCHEMA = "doc_id long, text string, source string, removed_lines string, line string"


def expected(rows, min_sites, min_words, max_share):
    sites, first = defaultdict(set), {}
    for i, text, site, *_ in rows:
        for line in (text or "").split("\n"):
            if len(line.split()) >= min_words:
                sites[line].add(site)
                first[line] = min(first.get(line, i), i)
    size = {i: len((text or "").split()) for i, text, *_ in rows}
    out = {}
    for i, text, *_ in rows:
        given = (text or "").split("\n")
        goes = [len(x.split()) >= min_words and len(sites[x]) >= min_sites and first[x] != i for x in given]
        words = defaultdict(int)
        for x, g in zip(given, goes):
            if g:
                words[first[x]] += len(x.split())
        both = {f: min(n, size[f]) for f, n in words.items()}
        copy = any(n > max_share * (size[i] + size[f] - n) for f, n in both.items())
        out[i] = text if not any(goes) or (copy and sum(words.values()) > max_share * size[i]) else "\n".join(
            x for x, g in zip(given, goes) if not g)
    return out


def test_matches_exact_counts(spark):
    rng = random.Random(7)
    shared = [f"shared line number {k}" for k in range(30)] + ["ok", "", "two words"]
    rows = []
    for i in range(400):
        text = "\n".join(rng.choice(shared) if rng.random() < 0.4 else f"own words {i} {k} here" for k in range(rng.randrange(12)))
        # Line k spreads over about k sites, so that some lie right at the threshold.
        rows.append((i, text, rng.choice([None, *"abcdefg"]), "", "x"))
    rows += [(900, None, "a", None, None), (901, "", "b", "", ""), (902, "shared line number 1", "c", "", "")]
    for least in (3, 7):
        got = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_sites=least).collect()
        assert {r.doc_id: r.text for r in got} == expected(rows, least, 3, 0.8)
        assert len(got) == len(rows)


def test_near_threshold_lines_are_counted_exactly(spark):
    rows = [(n * 1000 + s, f"the line on {n}", f"s{s}") for n in range(15, 26) for s in range(n)]
    found = lines.widespread(spark.createDataFrame(rows, "doc_id long, line string, site string"), 20).collect()
    assert sorted(r.line for r in found) == [f"the line on {n}" for n in range(20, 26)]
    assert all(r.first_doc % 1000 == 0 for r in found)


def test_copies_are_left_whole(spark):
    text = "a long line of its own\nand another such line\nand one more of them"
    rows = [(i, text, f"s{i}", "", "") for i in range(6)]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.text for r in got} == {text} and {r.removed_lines for r in got} == {0}


def test_pages_put_together_from_several_lose_their_lines(spark):
    notice = "\n".join(f"the notice goes on with sentence {k}" for k in range(9))
    own = {i: "\n".join(f"what page {i} alone says in line {k}" for k in range(9)) for i in range(3)}
    rows = [(i, f"{own[i]}\n{notice}", f"s{i}", "", "") for i in range(3)]
    rows += [(10 * n + i, own[i], f"s{n}{i}", "", "") for n in (1, 2) for i in range(3)]
    rows += [(30, "\n".join(own.values()), "v", "", ""), (31, f"{notice}\nfew own words", "w", "", "")]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].text == rows[0][1]
    assert (got[30].text, got[30].removed_lines) == ("", 27)
    assert (got[31].text, got[31].removed_lines) == ("few own words", 9)


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    line = lambda k: f"the shared line with number {k}"
    rows = [(i, f"{line(0)}\nowned by {i} alone in full", f"s{i}", "", "") for i in range(5)]
    rows += [(9, f"a unique first line here\n{line(0)}\nand a last one too", "a", "", ""),
             (9, f"{line(0)}\nanother unique line of it\nand yet one more line", "b", "", "")]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows + rows[-1:], SCHEMA)).collect()
    second = "another unique line of it\nand yet one more line"
    assert sorted(r.text for r in got if r.doc_id == 9) == ["a unique first line here\nand a last one too", second, second]


def test_empty_table(spark):
    assert lines.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
