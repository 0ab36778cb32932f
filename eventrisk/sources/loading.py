"""Typed loads of the inputs: Parquet tables and tab-separated extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.sources.schemas import INPUT_TABLES


class SchemaMismatchError(RuntimeError):
    """Raised when stored column names or types differ from the declaration."""


def _strip_nullability(dt: T.DataType) -> str:
    # Stored tables are compared by column names and types; nullability
    # differs between writers and is not checked.
    return dt.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    got = [(f.name, _strip_nullability(f.dataType)) for f in actual.fields]
    want = [(f.name, _strip_nullability(f.dataType)) for f in declared.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatchError(
            f"{what}: stored schema differs from the declaration; "
            f"expected but absent {missing}, present but not declared {extra}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str = "") -> DataFrame:
    """Read a Parquet table and fail unless its columns match ``schema`` exactly."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what or path)
    return df


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one of the named inputs (``fire_perimeters``, ``weather_obs``, ...)
    from ``input_dir`` with its declared schema."""
    schema, _ = INPUT_TABLES[table]
    return read_declared(spark, f"{input_dir.rstrip('/')}/{table}.parquet", schema, table)


# Text layout of an extract: one header line, then a line for each row with its
# fields parted by tabs; \N for NULL, nothing for an empty string, timestamps with up
# to six fraction digits, nested values as JSON. Tabs, line feeds, carriage returns
# and backslashes inside strings are written as \t, \n, \r and \\.
NULL_FIELD = "\\N"
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType, T.MapType))


def _unescaped(field: Column) -> Column:
    """The string that was written; a backslash pair is set aside first, so it starts no other escape."""
    text = F.replace(field, F.lit("\\\\"), F.lit("\x00"))
    for raw, written in list(ESCAPES.items())[1:]:
        text = F.replace(text, F.lit(written), F.lit(raw))
    return F.replace(text, F.lit("\x00"), F.lit("\\"))


def load_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load tab-separated text files into a typed table.

    A line with the wrong number of fields or a value that is not of its declared
    type fails the load, also if only the rows are counted. Malformed JSON in a
    nested column fails when the column is read.
    """
    header = "\t".join(schema.fieldNames())
    lines = spark.read.text(path).filter(F.col("value") != header)
    n = len(schema.fields)
    fields = F.split("value", "\t", -1)
    given = lambda i: F.when(F.get("_fields", F.lit(i)) != NULL_FIELD, F.get("_fields", F.lit(i)))
    typed = [(i, f) for i, f in enumerate(schema.fields) if not _nested(f.dataType) and f.dataType != T.StringType()]
    unreadable = F.lit(False)
    for i, f in typed:
        unreadable = unreadable | (given(i).isNotNull() & given(i).try_cast(f.dataType).isNull())
    # A filter is evaluated whichever columns are asked for.
    fail = lambda why: F.raise_error(F.concat(F.lit(why), F.left("value", F.lit(200)))).cast("boolean")
    rows = lines.withColumn("_fields", fields).filter(
        F.when(F.size("_fields") != n, fail(f"line does not have {n} fields: "))
        .when(unreadable, fail("line has a value of the wrong type: ")).otherwise(True))
    cols = []
    for i, f in enumerate(schema.fields):
        if _nested(f.dataType):
            value = F.from_json(_unescaped(given(i)), f.dataType, {"mode": "FAILFAST"})
        else:
            value = _unescaped(given(i)) if f.dataType == T.StringType() else given(i).try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return rows.select(*cols)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as tab-separated text in the layout :func:`load_delimited` reads."""
    def field(f: T.StructField) -> Column:
        text = F.to_json(F.col(f.name)) if _nested(f.dataType) else F.col(f.name).cast("string")
        if _nested(f.dataType) or f.dataType == T.StringType():
            for raw, written in ESCAPES.items():
                text = F.replace(text, F.lit(raw), F.lit(written))
        return F.coalesce(text, F.lit(NULL_FIELD))

    line = F.concat_ws("\t", *[field(f) for f in df.schema.fields])
    # One column of ready-made lines; its name becomes each file's header.
    (df.select(line.alias("\t".join(df.columns))).write.mode("errorifexists")
     .options(header="true", sep="\x01", quote="", escapeQuotes="false", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(path))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL, and key values held by more than one row.

    One row per offending key value: the key (NULL for the NULL group) and
    ``rows``, the number of rows carrying it. A partial aggregate on the key,
    so hot keys are combined map-side before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col(key).isNull() | (F.col("rows") > 1))


def load_summary(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row describing a loaded table: rows, NULL keys and repeated keys."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "null_keys", "repeated_keys")
