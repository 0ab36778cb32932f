"""Seeded hash keys that make samples uniform and reproducible.

A row's key is the lower-case hex MD5 of ``'<purpose>:<seed>:<id>'``. Ordering
by (key, id) is a random permutation that does not depend on partitioning or
input order, so any engine that can compute MD5 picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(id_col: Column | str, purpose: str, seed: int = 42) -> Column:
    """Hex MD5 of ``'<purpose>:<seed>:'`` followed by the decimal id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), c.cast("string")))


def key_bucket(key: Column, hex_digits: int = 4) -> Column:
    """The leading hex digits of a key as an integer bucket (65,536 for four digits).

    MD5 is uniform, so buckets have nearly equal sizes whatever the data.
    """
    return F.conv(F.substring(key, 1, hex_digits), 16, 10).cast("int")
