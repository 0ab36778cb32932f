"""Fingerprints of texts that add up over paragraphs.

A homomorphic multiset hash: each paragraph is hashed to a wide vector, and a
text's fingerprint is the sum of its paragraphs' vectors, lane by lane modulo a
power of two. The order of paragraphs does not matter, and adding or removing
one adds or subtracts its vector, without the rest of the text.

A paragraph's vector has two parts. The identity lanes come from its SHA-256,
so equal fingerprints mean equal paragraphs. The content lanes add +1 or -1 for
every pair of neighbouring words, so the distance of two sums estimates how
many word pairs differ, and with it how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.llm.words import SPACES, let

IDENTITY_LANES = 8
CONTENT_LANES = 64
MODULUS = 2 ** 32
_BLOCK = 30_000             # hashes summed with 16 bits a lane; longer texts have several blocks
_EVERY_16TH = 0x0001000100010001


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: (a + x) % MODULUS)


def _identity(paragraphs: Column) -> Column:
    digests = F.transform(paragraphs, lambda p: F.sha2(p, 256))
    return let(digests, lambda d: F.transform(F.sequence(F.lit(1), F.lit(IDENTITY_LANES)), lambda lane: _total(
        F.transform(d, lambda x: F.shiftrightunsigned(F.xxhash64(x, lane), 32)))))


def _pairs(paragraphs: Column) -> Column:
    """A hash for each word and the one after it in its paragraph."""
    return F.flatten(F.transform(paragraphs, lambda p: let(
        F.filter(F.split(p, SPACES), lambda w: w != ""),
        lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1))))))


def fingerprints(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of each text: ``key`` and ``lanes``, an array of numbers below 2**32.

    Paragraphs are parted by line feeds. A null text counts as empty, which is
    one empty paragraph. Rows that repeat a key are parts of one text: their
    fingerprints are added. Other columns are ignored.
    """
    paragraphs = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    rows = texts.select(F.col(key).alias("_key"), paragraphs.alias("_paragraphs"))
    # One array holds the identity lanes and then a hash for each word pair.
    each = rows.select("_key", F.posexplode(F.concat(
        _identity(F.col("_paragraphs")), _pairs(F.col("_paragraphs")))).alias("at", "hash"))
    pair = F.col("at") >= IDENTITY_LANES
    # Bit k, k + 16, ... of a pair's hash are its +1 or -1 in four lanes, so one sum counts four lanes' ones.
    ones = [F.sum(F.when(pair, F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(_EVERY_16TH))).otherwise(0)).alias(f"ones{k}")
            for k in range(16)]
    blocks = each.groupBy("_key", F.floor(F.col("at") / _BLOCK).alias("block")).agg(
        F.sum(pair.cast("long")).alias("pairs"), *ones,
        *[F.sum(F.when(F.col("at") == k, F.col("hash")).otherwise(0)).alias(f"identity{k}") for k in range(IDENTITY_LANES)])
    counted = [(F.lit(2) * F.sum(F.shiftrightunsigned(f"ones{k}", 16 * part).bitwiseAND(F.lit(0xFFFF))) - F.sum("pairs"))
               for k in range(16) for part in range(4)]
    lanes = [F.pmod(lane, F.lit(MODULUS)) for lane in [*[F.sum(f"identity{k}") for k in range(IDENTITY_LANES)], *counted]]
    return blocks.groupBy(F.col("_key").alias(key)).agg(F.array(*lanes).alias("lanes"))


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def as_text(lanes: Column) -> Column:
    """A fingerprint as lower-case hex digits, eight a lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1, by the word pairs they share.

    Equal fingerprints give 1, also for texts without words. The estimate's
    standard error is at most 1 / sqrt(lanes), an eighth.
    """
    signed = lambda lanes: F.transform(F.slice(lanes, IDENTITY_LANES + 1, CONTENT_LANES), lambda x: F.when(
        x >= MODULUS // 2, x - MODULUS).otherwise(x).cast("double"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda t, x: t + x)
    both = let(signed(a), lambda x: let(signed(b), lambda y: F.struct(
        add(F.zip_with(x, y, lambda i, j: 2 * i * j)).alias("shared"),
        add(F.zip_with(x, y, lambda i, j: i * i + j * j)).alias("size"))))
    estimate = let(both, lambda s: F.when(s["size"] > 0, s["shared"] / s["size"]).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)))
