"""Mix sources to target weights by repeating and thinning documents.

Each source gets a share of all words by its weight, limited to a number of
repeats of what it has; the words beyond that limit are shared out again. The
ratio of target to size is the source's rate: every document is taken
floor(rate) times, and once more with a probability equal to the fraction,
drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch
from eventrisk.llm.words import n_words
from eventrisk.operators.ranking import global_rank

SEEDS = 64


def draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) * F.lit(2.0 ** -53)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float, scratch: Scratch) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. In code-point
    order (null last) the sources take the ``weights`` in turn. The fill level
    ``words per weight`` rises as sources reach ``max_repeats`` times their
    size, until no other source is above that.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()])
    at = ((F.col("rank") - 1) % len(weights) + 1).cast("int")
    weighted = scratch.keep(ranked.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), at).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most")))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, limited = 0.0, -1
    while total:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        row = weighted.agg(F.count_if(full).alias("n"), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                           F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if row[0] == limited or not row[2]:
            break
        limited, level = row[0], (total - row[1]) / row[2]
    return weighted.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = (1, 2, 3),
                max_repeats: float = 3, seeds: int = SEEDS) -> DataFrame:
    """Add how often to take each document: ``copies``, with ``size``, ``source_size`` and ``target``.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is by default the number
    of words in ``text``, 0 for a null text. Other columns are kept, except for
    ones with the added names. Null is a source of its own. Rows that repeat an
    id share its draw. A source without words has target 0 and takes its
    documents 0 times.

    Of ``seeds`` hash seeds, each source uses the one whose draws bring its
    words nearest to the target, so small sources come near it too. The draws
    do not depend on partitioning: a rerun takes the same documents.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = (docs.withColumn("size", n_words(F.col("text")) if size is None else size)
             .drop("source_size", "target", "copies"))
    narrow = scratch.keep(sized.select("doc_id", F.col("source").alias("_source"), "size"))
    sizes = narrow.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = source_targets(sizes, weights, max_repeats, scratch).select(
        F.col("source").alias("_from"), "source_size", "target", F.floor(rate).alias("_whole"),
        (rate - F.floor(rate)).alias("_part"))
    extra = [F.sum(F.when(draw(F.col("doc_id"), F.lit(k)) < F.col("_part"), F.col("size")).otherwise(0)).alias(f"_{k}")
             for k in range(seeds)]
    off = [F.struct(F.abs(F.col(f"_{k}") - F.col("_part") * F.col("source_size")), F.lit(k).alias("seed"))
           for k in range(seeds)]
    seeded = scratch.keep(narrow.join(rates, F.col("_source").eqNullSafe(F.col("_from")))
                          .groupBy(*rates.columns).agg(*extra)
                          .withColumn("_seed", F.array_min(F.array(*off))["seed"])
                          .drop(*[f"_{k}" for k in range(seeds)]))
    copies = F.col("_whole") + (draw(F.col("doc_id"), F.col("_seed")) < F.col("_part")).cast("long")
    return (sized.join(seeded, F.col("source").eqNullSafe(F.col("_from")))
            .select(*[sized[c] for c in sized.columns], "source_size", "target", copies.alias("copies")))


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """Each document as often as ``copies`` says, with the given columns."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select(*columns, times.alias("_copy")).drop("_copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = Scratch(spark, "sizes").keep(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")))
    return mix_sources(sized, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
