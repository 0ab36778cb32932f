"""Quality rules whose thresholds follow the language and source of a text.

Two fixed base rules reject very short and mostly repeated texts. The others
compare a measure with what is usual for its group: quantile sketches per
language and source give the middle half of the measure, and a text fails
where it lies far outside. Sketches merge, so a group too small to judge by
takes its language's sketch, or that of all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch
from eventrisk.llm.words import let, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP = 100
SKETCH_SIZE = 400
FENCE = 4.0

# The measures judged by group, with the least distance from the middle half that counts as far outside.
MEASURES = {"symbols_per_word": 0.1, "word_length": 2.0, "repeated_share": 0.15, "duplicate_lines_per_word": 0.02}


def repeated_words(given: Column) -> Column:
    """Words that lie in a run of three found at least twice in the same array of words.

    Runs are compared by 64-bit hash. Sorting them with their places puts equal
    runs side by side, so the work grows as n log n for any text.
    """
    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        repeated = let(placed, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        steps = let(places, lambda p: F.transform(
            p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    runs = let(given, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
        F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    none = F.lit(0).cast("long")
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(none))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each text, with its ``doc_id``, ``lang`` and ``source``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return docs.select(
        "doc_id", "lang", "source",
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.when(
            F.size(w) > 3, repeated_words(w)).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"))).alias("w"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def thresholds(measured: DataFrame, scratch: Scratch) -> DataFrame:
    """Per ``lang`` and ``source`` the lowest and highest accepted value of each measure."""
    sketches = scratch.keep(measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[
        F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]))
    merged = lambda df, *by: df.groupBy(*by).agg(F.sum("n").alias("n"), *[
        F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    by_language = merged(sketches, "lang")
    usual = lambda df, name: df.select(*[c for c in df.columns if c in ("lang", "source")], F.struct(
        "n", *MEASURES).alias(name))
    joined = (usual(sketches, "own").alias("a")
              .join(usual(by_language, "language").alias("b"), F.col("a.lang").eqNullSafe(F.col("b.lang")))
              .crossJoin(F.broadcast(usual(merged(by_language), "all")))  # one row
              .select("a.lang", "a.source", F.when(F.col("own.n") >= MIN_GROUP, F.col("own")).when(
                  F.col("language.n") >= MIN_GROUP, F.col("language")).otherwise(F.col("all")).alias("s")))
    bounds = []
    for m, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(f"s.{m}"), F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(F.lit(least), FENCE * (high - low))
        bounds += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return scratch.keep(joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *bounds))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts of every document, whether it fails a base rule, and whether to keep it.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. A null text counts as empty; null languages and sources are
    groups of their own. ``failed`` names the measures out of bounds. Each row
    is judged on its own, repeated rows alike. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    measured = scratch.keep(measure(docs)).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbols_per_word": per_word("n_symbols"), "word_length": per_word("word_chars"),
        "repeated_share": per_word("n_repeat_words"), "duplicate_lines_per_word": per_word("n_dup_lines")})
    accepted = thresholds(measured.filter(~F.col("base_failed")), scratch)
    failed = F.filter(F.array(*[F.when((F.col(m) < F.col(f"{m}_low")) | (F.col(m) > F.col(f"{m}_high")), F.lit(m))
                                for m in MEASURES]), lambda m: m.isNotNull())
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (measured.join(accepted, same, "left").withColumn("failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
