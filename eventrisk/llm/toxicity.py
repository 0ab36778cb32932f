"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the terms that tell toxic examples
from others. A block-max inverted index finds the exact nearest examples: its
posting lists are cut into blocks of examples, each with its largest weight, so
blocks that cannot beat the best found so far are never opened. The neighbours
vote in proportion to their cosine, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch
from eventrisk.llm.words import hashed_words, in_fold, slices

MAX_TOXIC, MAX_CLEAN = 3_000, 9_000  # labelled examples learned from, drawn by a hash of their ids
NEIGHBOURS = 15
BLOCK = 64
LEAST_EVIDENCE = 15.0                # log-likelihood ratio of a term between the classes
LEAST_ODDS = 10.0                    # how much likelier than usual an example with the term is toxic
PRIOR_WEIGHT = 1.0
_U = np.uint64


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each distinct term of each text."""
    hashes, bounds = hashed_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][:len(rows)])
    return rows[first], hashes[first], np.diff(np.r_[first, len(rows)])


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch["text"]):
            part = batch.slice(lo, hi - lo)
            rows, terms, counts = _term_counts(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows)), part["toxic"].take(pa.array(rows)), pa.array(terms.view(np.int64)),
                 pa.array(counts, pa.int64())], ["doc_id", "toxic", "term", "count"])


@dataclass
class NearestExamples:
    """A block-max inverted index over the examples' unit vectors."""

    terms: np.ndarray      # sorted hashes
    idf: np.ndarray
    ids: np.ndarray        # of the examples
    toxic: np.ndarray
    prior: float           # share of toxic ones among examples without any of the terms
    examples: np.ndarray   # postings by term, then example
    weights: np.ndarray
    at: np.ndarray         # [term, block]: where the block's postings start; one more column for the end
    largest: np.ndarray    # [term, block]: the largest weight

    @classmethod
    def build(cls, terms, idf, ids, toxic, prior, term, example, count) -> NearestExamples:
        """``term``, ``example`` and ``count`` are parallel: positions in ``terms`` and ``ids``, and how often."""
        weight = (1 + np.log(count)) * idf[term]
        weight = weight / np.sqrt(np.bincount(example, weight ** 2, len(ids)))[example]
        order = np.lexsort((example, term))
        term, example, weight = term[order], example[order], weight[order]
        blocks = -(-len(ids) // BLOCK)
        place = term * blocks + example // BLOCK
        starts = np.searchsorted(place, np.arange(len(terms) * blocks + 1))
        largest = np.zeros(len(terms) * blocks)
        np.maximum.at(largest, place, weight)
        rows = np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1)
        return cls(terms, idf, ids, toxic, prior, example, weight, starts[rows], largest.reshape(len(terms), blocks))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples with any of the terms; ties go to the first."""
        query = (1 + np.log(counts)) * self.idf[terms]
        query = query / np.sqrt((query ** 2).sum())
        bound = query @ self.largest[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(found) == k and bound[block] < cosines[-1] - 1e-9):
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, query):
                a, b = self.at[term, block], self.at[term, block + 1]
                scores[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(scores)
            found, cosines = np.r_[found, hit + block * BLOCK], np.r_[cosines, scores[hit]]
            best = np.lexsort((found, -np.round(cosines, 12)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The share of toxic votes, drawn to the prior when votes are weak, and the examples that voted."""
        if not len(terms):
            return self.prior, []
        found, cosines = self.nearest(terms, counts)
        votes = (cosines * self.toxic[found]).sum() + PRIOR_WEIGHT * self.prior
        return float(votes / (cosines.sum() + PRIOR_WEIGHT)), self.ids[found].tolist()


def _known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position in ``terms`` and count, for those of the texts' terms that are among ``terms``."""
    hashes, bounds = hashed_words(texts)
    if not len(terms):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == hashes)
    rows = np.searchsorted(bounds, hit, "right") - 1
    keys, counts = np.unique(rows * len(terms) + at[hit], return_counts=True)
    return keys // len(terms), keys % len(terms), counts


def fit_examples(docs: DataFrame, labels: DataFrame) -> NearestExamples:
    """Learn from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null: not labelled). At
    most ``MAX_TOXIC`` and ``MAX_CLEAN`` of them are used, so the index has a
    fixed greatest size; how common a term is counts over all ``docs``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "toxicity")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    labels = labels.groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = lambda toxic, most: labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = scratch.keep(drawn(1, MAX_TOXIC).unionByName(drawn(0, MAX_CLEAN)))
    counted = scratch.keep(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        _example_terms, "doc_id long, toxic int, term long, count long"))
    sizes = {r.toxic: r.n for r in chosen.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    t, c = F.col("t"), F.col("c")
    share = n_toxic / max(n_toxic + n_clean, 1)
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((t + c) * F.lit(p)))).otherwise(0.0)
    telling = (counted.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
               .filter(((t + 0.5) * n_clean >= LEAST_ODDS * (c + 0.5) * n_toxic) & (2 * (part(t, share) + part(c, 1 - share)) >= LEAST_EVIDENCE))
               if n_toxic and n_clean else counted.limit(0)).select("term")
    terms = np.sort(np.array([r.term for r in telling.collect()], np.int64).view(_U))

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                n += np.bincount(_known_terms(batch.column(0).slice(lo, hi - lo), terms)[1], minlength=len(terms))
            total += len(batch)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some], pa.int64()), pa.array(np.r_[total, n[some]], pa.int64())],
                                         ["at", "n"])

    common = {r["at"]: r["n"] for r in docs.select("text").mapInArrow(document_counts, "at long, n long").groupBy("at").agg(
        F.sum("n").alias("n")).collect()}
    idf = np.log((1 + common.get(-1, 0)) / (1 + np.array([common.get(i, 0) for i in range(len(terms))], float))) + 1
    known = spark.createDataFrame([(int(x),) for x in terms.view(np.int64)], "term long")
    rows = counted.join(F.broadcast(known), "term").orderBy("doc_id", "term").collect()
    ids, example = np.unique(np.array([r.doc_id for r in rows], np.int64), return_inverse=True)
    toxic = np.zeros(len(ids))
    toxic[example] = [r.toxic for r in rows]
    without = n_toxic - toxic.sum(), n_toxic + n_clean - len(ids)
    prior = min((without[0] + 0.5) / (without[1] + 1), 0.49) if n_toxic else 0.0
    term = np.searchsorted(terms, np.array([r.term for r in rows], np.int64).view(_U))
    return NearestExamples.build(terms, idf, ids, toxic, float(prior), term, example,
                                 np.array([r["count"] for r in rows], float))


def score_toxicity(docs: DataFrame, examples: NearestExamples) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``evidence`` (the examples that voted, nearest first) of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text
    without telling terms, as a null or empty one, gets the prior and no
    evidence. Rows are scored one by one, repeated ones alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                rows, terms, counts = _known_terms(batch.column(1).slice(lo, hi - lo), index.terms)
                cuts = np.searchsorted(rows, np.arange(hi - lo + 1))
                out = [index.score(terms[a:b], counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([s for s, _ in out], pa.float64()),
                     pa.array([e for _, e in out], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 0)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    return score_toxicity(docs, fit_examples(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
