"""Turn raw documents into packed training windows.

Each stage works on what the one before it kept, stored as Parquet in the
shared folder. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.lines import remove_repeated_lines
from eventrisk.llm.mixing import mix_sources, repeat_documents
from eventrisk.llm.near_duplicates import near_duplicates
from eventrisk.llm.packing import pack_documents
from eventrisk.llm.tables import Scratch
from eventrisk.llm.toxicity import fit_examples, score_toxicity

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the labelled examples mark as toxic."""
    examples = fit_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    columns = docs.columns
    scores = score_toxicity(docs, examples).filter(F.col("score") >= TOXIC).select("doc_id").distinct()
    return docs.join(scores, "doc_id", "left_anti").select(columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that several sources repeat."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    gone = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target sizes."""
    return repeat_documents(mix_sources(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training windows of 2,048 tokens, one row per piece of a document."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near-duplicates", drop_near_duplicates),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
