"""Remove lines that many sites repeat: notices, menus and passages passed around.

How many distinct sites carry a line is estimated by a HyperLogLog sketch per
line hash; sketches merge, so a line on every site costs no more than any
other. Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch
from eventrisk.llm.words import let, n_words

MIN_SITES = 3
MIN_WORDS = 3
MAX_SHARE = 0.8
LOG2_REGISTERS = 8  # a standard error of about 7 %
NEAR = 0.3          # estimates within this share of the threshold are counted exactly


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def widespread(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Each ``line`` found on at least ``min_sites`` distinct sites, with its ``first_doc``.

    ``lines`` has a row per occurrence: ``line`` (a hash), ``site`` (not null)
    and ``doc_id``.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG2_REGISTERS)).alias("sites"),
        F.min("doc_id").alias("first_doc")).filter(F.col("sites") >= (1 - NEAR) * min_sites)
    certain = F.col("sites") > (1 + NEAR) * min_sites
    exact = (lines.join(spread.filter(~certain), "line").select("line", "first_doc", "site").distinct()
             .groupBy("line", "first_doc").count().filter(F.col("count") >= min_sites))
    return spread.filter(certain).select("line", "first_doc").unionByName(exact.select("line", "first_doc"))


def remove_repeated_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                          min_words: int = MIN_WORDS, max_share: float = MAX_SHARE) -> DataFrame:
    """Take lines that occur on ``min_sites`` sites out of all documents but the first that has them.

    ``docs`` needs ``doc_id``, ``text`` and the ``site`` column; all columns are
    kept, with ``text`` changed and ``removed_lines`` and ``removed_words``
    added (replacing columns of these names). Lines are parted by line feeds
    and compared exactly (by 64-bit hash); ones with fewer than ``min_words``
    words stay. The first document is the one with the smallest ``doc_id``, so
    every line stays in the corpus once.

    A document is left whole, for near-duplicate removal to judge, if more than
    ``max_share`` of its words would go and it is a copy of one document: the
    lines that this one was first to have make up more than ``max_share`` of the
    words of both together. Pages put together from several documents lose their
    repeated lines, even if nothing is left. Null is a site of its own; null and empty
    texts, and documents without an id, are returned unchanged. Rows that share an
    id count as one document; each loses lines by its own text.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    docs = docs.drop("removed_lines", "removed_words")
    lines = scratch.keep(
        docs.withColumn("_words", n_words(F.col("text")))  # before the lines are parted, so once a document
        .withColumn("_version", F.xxhash64("text"))
        .select("doc_id", "_version", F.coalesce(F.col(site).cast("string"), F.lit("\x00")).alias("site"),
                F.col("_words").alias("doc_words"), F.posexplode(_lines(F.col("text"))).alias("at", "text"))
        .select("doc_id", "_version", "site", "doc_words", "at", F.xxhash64("text").alias("line"), n_words(F.col("text")).alias("words"))
        .filter(F.col("words") >= min_words))
    sizes = lines.groupBy(F.col("doc_id").alias("first_doc")).agg(F.max("doc_words").alias("first_words"))
    found = scratch.keep(widespread(lines, min_sites).join(sizes, "first_doc"))
    gone = (lines.join(found, "line").filter(F.col("doc_id") != F.col("first_doc"))
            .groupBy(F.col("doc_id").alias("_id"), "_version", "first_doc")
            .agg(F.collect_set("at").alias("at"), F.sum("words").alias("words"), F.max("doc_words").alias("doc_words"),
                 F.least(F.sum("words"), F.max("first_words")).alias("both"), F.max("first_words").alias("first_words"))
            .withColumn("copy", F.col("both") > max_share * (F.col("doc_words") + F.col("first_words") - F.col("both")))
            .groupBy("_id", "_version").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("_at"), F.sum("words").alias("_words"),
                                F.max("copy").alias("_copy")))
    changed = F.col("_at").isNotNull() & (~F.col("_copy") | (F.col("_words") <= max_share * n_words(F.col("text"))))
    left = let(_lines(F.col("text")), lambda given: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(given) - 1), F.col("_at")), lambda i: F.get(given, i)), "\n"))
    return (docs.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left").withColumn("_changed", changed)
            .withColumns({"text": F.when(F.col("_changed"), left).otherwise(F.col("text")),
                          "removed_lines": F.when(F.col("_changed"), F.size("_at")).otherwise(0),
                          "removed_words": F.when(F.col("_changed"), F.col("_words")).otherwise(0)})
            .drop("_id", "_version", "_at", "_words", "_copy", "_changed"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that several sources repeat."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_repeated_lines(docs)
