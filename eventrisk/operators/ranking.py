"""Global ranks and running sums without funnelling a table through one task.

An unpartitioned window sorts the whole table in a single task. Instead the
rows are range-partitioned on the ordering, each range is summed locally with
a window keyed on its partition id, and a small table of per-range totals
supplies each range's offset. The range-partitioned rows are checkpointed
first, so the ranges every later step sees are the same even if tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _num_ranges(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def running_sums(df: DataFrame, order: list[Column], values: list[str],
                 groups: list[str] | None = None, num_ranges: int | None = None) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows strictly earlier in ``order``.

    ``order`` must be a total order within each group (break ties with a key).
    With ``groups`` the sums restart for each group.
    """
    groups = groups or []
    n = num_ranges or _num_ranges(df)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in groups], *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    local = (Window.partitionBy("_range", *groups).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    with_local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_local_{v}") for v in values])
    totals = ranged.groupBy("_range", *groups).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) \
        if groups else Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (range, group): as small as the number of ranges times groups.
    offsets = totals.select("_range", *groups, *[
        F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in values])
    joined = with_local.join(F.broadcast(offsets), ["_range", *groups], "inner")
    out = joined.select(*df.columns, *[
        (F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"{v}_before") for v in values])
    return out


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                groups: list[str] | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (a total order), like ``row_number``."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(ones, order, ["_one"], groups=groups)
    return ranked.withColumn(name, (F.col("_one_before") + 1).cast("long")).drop("_one", "_one_before")
