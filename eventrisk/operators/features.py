"""Column moments and z-score standardization.

The moments of all columns come from one aggregate; the z-scores are then one
projection. Standardizing new data reuses stored training moments, never the
new data's own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ZeroVarianceError(ValueError):
    """Raised when a column cannot be standardized (deviation zero or undefined)."""


@dataclass(frozen=True)
class Moments:
    n: int
    mean: float | None
    sd: float | None


def moments_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``n`` non-NULL values, ``mean``, sample ``sd``.

    ``sd`` uses divisor n - 1 and is NULL below two values; the mean is NULL
    with no values.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"{c}__n").cast("bigint").alias("n"),
        F.col(f"{c}__mean").cast("double").alias("mean"),
        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).cast("double").alias("sd"),
    ) for c in cols])
    return wide.select(F.inline(rows))


def column_moments(df: DataFrame, cols: list[str]) -> dict[str, Moments]:
    """The moments of ``cols`` on the driver: three numbers per column."""
    return {r["column_name"]: Moments(int(r["n"]), r["mean"], r["sd"])
            for r in moments_table(df, cols).collect()}


def check_moments(moments: dict[str, Moments]) -> None:
    for c, m in moments.items():
        if m.sd is None or m.sd != m.sd or m.sd == 0.0:
            raise ZeroVarianceError(f"column {c} has zero or undefined standard deviation; "
                                    "it cannot be standardized")


def zscore(x, mean: float, sd: float):
    """``(x - mean) / sd`` as a Column; NULL stays NULL."""
    c = F.col(x) if isinstance(x, str) else x
    return (c - F.lit(float(mean))) / F.lit(float(sd))


def standardize(df: DataFrame, cols: list[str], prefix: str = "cs_",
                stats: dict[str, Moments] | None = None) -> tuple[DataFrame, dict[str, Moments]]:
    """Add ``<prefix><col> = (col - mean) / sd`` for each column, keeping the originals.

    Moments are computed from ``df`` unless ``stats`` is given (e.g. training
    moments stored with a model). NULL stays NULL. A zero or undefined
    deviation raises :class:`ZeroVarianceError` naming the column.
    """
    stats = stats if stats is not None else column_moments(df, cols)
    check_moments({c: stats[c] for c in cols})
    zs = {f"{prefix}{c}": zscore(c, stats[c].mean, stats[c].sd) for c in cols}
    return df.withColumns(zs), stats
