"""A table store: named Parquet tables under one root, grouped in namespaces.

``final.analysis`` lives at ``<root>/final/analysis``; an unqualified name goes
to the ``work`` namespace. Storing over an existing table is an error, so a
result is never silently replaced. Any Hadoop-compatible root works (HDFS, S3,
a shared mount); the root is usually a fresh folder from
:func:`eventrisk.session.new_run_dir`.

Wide values that many rows have in common, such as a day's fire perimeters, can be
stored once in a table of their own (see :class:`Shared`). :meth:`TableStore.read`
returns them with every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "work"
SHARED = "shared_columns"  # metadata of a key column that leads to another table


@dataclass(frozen=True)
class Shared:
    """``columns`` that rows take from ``table`` by ``key``; rows without a key have NULLs.

    ``table`` holds each key once.
    """
    table: str
    key: str
    columns: tuple[str, ...]


class TableExistsError(RuntimeError):
    """Raised when a table is stored under a name that already holds one."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they made themselves."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


class TableStore:
    """Named tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def split_name(name: str) -> tuple[str, str]:
        if "." in name:
            namespace, table = name.split(".", 1)
        else:
            namespace, table = DEFAULT_NAMESPACE, name
        if not namespace or not table or "/" in name:
            raise ValueError(f"bad table name {name!r}")
        return namespace, table

    def path(self, name: str) -> str:
        namespace, table = self.split_name(name)
        return f"{self.root}/{namespace}/{table}"

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it is missing (like ``CREATE SCHEMA IF NOT EXISTS``)."""
        make_dirs(self.spark, f"{self.root}/{namespace}")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             shared: Shared | None = None) -> DataFrame:
        """Store ``df`` as a new table and return it read back from storage.

        Fails with :class:`TableExistsError` when the table exists; the existing
        table is left as it was. Reading the stored copy back cuts the lineage,
        so later steps start from the table instead of recomputing it.

        With ``shared``, ``df`` comes without those columns. They stay where they
        are and follow the key column's table when the new one is read.
        """
        namespace, _ = self.split_name(name)
        if self.exists(name):
            raise TableExistsError(f"table {name} already exists at {self.path(name)}")
        self.create_namespace(namespace)
        if shared:
            link = {SHARED: {"table": shared.table, "columns": list(shared.columns)}}
            df = df.withColumn(shared.key, F.col(shared.key).alias(shared.key, metadata=link))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, schema=df.schema if not partition_by else None)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Append rows to a table, creating it when missing."""
        namespace, _ = self.split_name(name)
        self.create_namespace(namespace)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def rows(self, name: str, schema=None) -> DataFrame:
        """A table without the columns that it shares with others."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        """A table with all its columns; shared ones come last."""
        rows = self.rows(name, schema)
        for field in rows.schema.fields:
            if SHARED in field.metadata:
                key, link = field.name, field.metadata[SHARED]
                values = self.rows(link["table"]).select(key, *link["columns"])
                # Rows without a key need no partner, and would all meet in one task.
                bare = rows.filter(F.col(key).isNull()).select(
                    "*", *[F.lit(None).cast(values.schema[c].dataType).alias(c) for c in link["columns"]])
                rows = (rows.filter(F.col(key).isNotNull()).join(values, key, "left").select(*bare.columns)
                        .unionByName(bare).withColumn(key, F.col(key).alias(key, metadata={})))
        return rows
