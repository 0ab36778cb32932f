"""Intermediate tables of a job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventrisk.session import new_run_dir
from eventrisk.sources.store import TableStore


class Scratch:
    """Stores a job's intermediate tables under one fresh folder and reads them back.

    Storing cuts the lineage, so a lost executor costs at most the current
    step. The folder lies under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.store = TableStore(spark, new_run_dir(spark, label))
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        return self.store.save(df, f"step{self.count}")
