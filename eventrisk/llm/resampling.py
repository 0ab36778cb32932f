"""Draw the documents most like a target text collection.

A document's weight is the sum of its words' log-odds between the target and
the whole collection, looked up in an array by the word's hash bucket. Random
noise from a Gumbel distribution, seeded by the document's id, turns the
highest scores into a sample in proportion to the weights. The score of the last
document drawn is found by selection, so only the drawn ones are sorted.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.selection import kth_smallest
from eventrisk.llm.tables import Scratch
from eventrisk.operators.ranking import global_rank

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # runs of digits, letters a-z and characters beyond ASCII


def buckets(text: Column, n: int = BUCKETS) -> Column:
    """The hash bucket of each word of a text, in order; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)),
                       lambda w: (F.crc32(w.cast("binary")) % n).cast("int"))


def bucket_counts(hashed: DataFrame, n: int = BUCKETS) -> list[int]:
    """How often each of the ``n`` buckets occurs in the ``buckets`` column."""
    counts = [0] * n
    for row in hashed.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[row["b"]] = row["count"]
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log-odds of each bucket in the target against the documents, both smoothed by one."""
    n, all_documents, all_target = len(documents), sum(documents), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
            for s, t in zip(documents, target)]


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a draw from the Gumbel distribution, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             n_buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document with its ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Of the documents with ``min_words`` words or more,
    ``percent`` in a hundred are drawn, rounded down, by highest score; ties go
    to the smaller id, null ids last. Null and empty texts have weight 0 and
    are never drawn. Repeated rows count and are drawn one by one. An empty
    target gives weights from the documents' own counts alone.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    hashed = scratch.keep(docs.select(F.col("doc_id").cast("long"), buckets(F.col("text"), n_buckets).alias("buckets")))
    gains = bucket_gains(bucket_counts(hashed, n_buckets),
                         bucket_counts(target.select(buckets(F.col("text"), n_buckets).alias("buckets")), n_buckets))
    # One constant for all rows: the array is folded into the plan before it runs.
    gain_of = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    weight = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + F.get(gain_of, b))
    scored = scratch.keep(hashed.select("doc_id", F.size("buckets").cast("long").alias("n_features"), weight.alias("weight"))
                          .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))

    eligible = F.col("n_features") >= min_words
    n_drawn = percent * scored.filter(eligible).count() // 100
    if not n_drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    place, order_id = -F.col("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1))
    cutoff, better = kth_smallest(scored.filter(eligible).select(place.alias("place")), n_drawn, scratch)
    tied = scored.filter(eligible & (place == cutoff)).select(order_id.alias("id"))
    last_id, _ = kth_smallest(tied, n_drawn - better, scratch)
    wins = eligible & ((place < cutoff) | ((place == cutoff) & (order_id <= last_id)))
    ranked = global_rank(scored.filter(wins), [place.asc(), order_id.asc()])
    # Rows that repeat the last id can exceed the number to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~wins).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, a tenth of them drawn to resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
