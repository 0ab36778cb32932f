"""Relational building blocks: current state, daily roll-ups, labels, set operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.functions.geometry import MULTIPOLYGON
from eventrisk.sources.schemas import FIRE_SRID, GEOMETRY


def latest_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key value: the row with the greatest ``order_col``.

    ``max_by`` is a partial aggregate, so each task keeps only its newest row
    per key before the shuffle; re-sent copies collapse map-side.
    """
    others = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    return df.groupBy(key).agg(latest).select(key, *[F.col("_row")[c].alias(c) for c in others])


def to_day(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def date_join(obs: DataFrame, daily: DataFrame, ts: str, day: str, how: str = "inner",
              broadcast_daily: bool = False) -> DataFrame:
    """Join observations to a table with one row per calendar day, on the observation's day.

    The daily table's ``day`` column is kept as the join key's value; pass
    ``broadcast_daily`` only when its size has been checked.
    """
    side = F.broadcast(daily) if broadcast_daily else daily
    keyed = obs.withColumn("_day", to_day(ts))
    joined = keyed.join(side.withColumnRenamed(day, "_day"), "_day", how)
    return joined.withColumn(day, F.col("_day")).drop("_day")


def ordered_names(name_col: str, sep: str = ", ") -> Column:
    """Aggregate: non-NULL values joined by ``sep`` in ascending code-point order.

    Duplicates and blank strings are kept; NULL when the group has no value.
    """
    return F.expr(f"listagg(`{name_col}`, '{sep}') WITHIN GROUP (ORDER BY `{name_col}`)")


def collect_geometry(geom_col: str, srid: int = FIRE_SRID) -> Column:
    """Aggregate: one MultiPolygon holding every part of the group's geometries.

    Overlapping parts are kept as they are (no dissolve); NULL geometries add
    nothing.
    """
    parts = F.flatten(F.collect_list(F.col(geom_col)["parts"]))
    return F.struct(F.lit(srid).cast("int").alias("srid"), F.lit(MULTIPOLYGON).alias("kind"),
                    parts.alias("parts")).cast(GEOMETRY)


def daily_rollup(fires: DataFrame, day_col: str = "alarm_date", name_col: str = "fire_name",
                 geom_col: str | None = "geom") -> DataFrame:
    """Fires per day: ``numfires``, ordered ``names`` and, optionally, collected ``geom``.

    NULL days are dropped. One partial aggregate keyed on the day; leave
    ``geom_col`` out when the perimeters are not needed, so they are never shuffled.
    """
    aggs = [F.count(F.lit(1)).alias("numfires"), ordered_names(name_col).alias("names")]
    if geom_col:
        aggs.append(collect_geometry(geom_col).alias("geom"))
    return fires.filter(F.col(day_col).isNotNull()).groupBy(day_col).agg(*aggs)


def add_label(df: DataFrame, name: str, value: int) -> DataFrame:
    """All columns plus a constant integer label."""
    return df.withColumn(name, F.lit(value).cast("int"))


def pad_to_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, adding missing ones as typed constants.

    Missing columns get their value from ``defaults`` or NULL, so tables of two
    shapes can be unioned by name.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def row_to_struct(df: DataFrame, name: str = "record") -> DataFrame:
    """Pack each whole row into one struct column."""
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias(name))


def anti_join_not_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is ``NOT IN`` the other table's keys, with SQL's NULL rules.

    A NULL among the other keys empties the result, and a row with a NULL key
    never qualifies. Spark plans this as a null-aware anti join.
    """
    right = other.select(F.col(key).alias("_k"))
    return df.sparkSession.sql(
        f"SELECT * FROM {{left}} WHERE `{key}` NOT IN (SELECT _k FROM {{right}})",
        left=df, right=right)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows whose key does not occur in the other table (``left_anti``).

    Agrees with :func:`anti_join_not_in` when the other keys are never NULL;
    unlike it, this can run as a shuffled join when both sides are large.
    """
    return df.join(other.select(key).distinct(), on=key, how="left_anti")


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both tables, matched by column name, duplicates removed (``UNION``)."""
    return a.unionByName(b).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not rows of ``b`` (``EXCEPT``)."""
    return a.subtract(b.select(*a.columns))


def update_from(target: DataFrame, source: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Set ``cols`` of the target from the source row with the same key.

    Columns missing from the target are added. A matched NULL overwrites the
    old value; unmatched rows keep theirs (NULL for new columns). The source
    must hold each key at most once.
    """
    src = source.select(F.col(key).alias("_key"), F.lit(True).alias("_matched"),
                        *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = target.join(src, target[key] == src["_key"], "left")
    out = []
    for c in target.columns:
        if c in cols:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    for c in cols:
        if c not in target.columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).alias(c))
    return joined.select(*out)


def earliest_row(df: DataFrame, ts: str, key: str) -> DataFrame:
    """The row with the smallest ``ts`` (NULLs last), ties to the smaller key."""
    return df.orderBy(F.col(ts).asc_nulls_last(), F.col(key).asc()).limit(1)


def profile_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of each column.

    One aggregate over the table, then one output row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"{c}__n"), F.count_distinct(F.col(c)).alias(f"{c}__d"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col("_rows").cast("bigint").alias("rows"),
        (F.col("_rows") - F.col(f"{c}__n")).cast("bigint").alias("nulls"),
        F.col(f"{c}__d").cast("bigint").alias("distinct_values"),
        F.col(f"{c}__min").cast("double").alias("min_value"),
        F.col(f"{c}__max").cast("double").alias("max_value"),
    ) for c in cols])
    return wide.select(F.inline(rows))


def approx_profile_columns(df: DataFrame, cols: list[str], rsd: float = 0.01,
                           accuracy: int = 10000) -> DataFrame:
    """As :func:`profile_columns` with sketches instead of exact distinct counts.

    Distinct counts come from HyperLogLog++ (relative error ``rsd``) and the
    quartiles from Greenwald-Khanna summaries (rank error about n/accuracy),
    so memory per task stays fixed however large the table is.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"{c}__n"),
                 F.approx_count_distinct(F.col(c), rsd).alias(f"{c}__d"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col("_rows").cast("bigint").alias("rows"),
        (F.col("_rows") - F.col(f"{c}__n")).cast("bigint").alias("nulls"),
        F.col(f"{c}__d").cast("bigint").alias("approx_distinct"),
        F.col(f"{c}__min").cast("double").alias("min_value"),
        F.col(f"{c}__q")[0].cast("double").alias("q1"),
        F.col(f"{c}__q")[1].cast("double").alias("median"),
        F.col(f"{c}__q")[2].cast("double").alias("q3"),
        F.col(f"{c}__max").cast("double").alias("max_value"),
    ) for c in cols])
    return wide.select(F.inline(rows))
