"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Independent trees part the
documents: each level of a tree has a hash function, and a document goes down
the branch named by its minwise token, the shingle that function ranks first.
Two sets agree there with a probability equal to their similarity, so alike
documents stay together while a branch shrinks. Small nodes are compared
exhaustively; repeating trees brings recall near one.

Documents with equal sets are one class and take part once. Nodes full of near
copies never shrink. Their members are first compared with the node's first
member alone. Those that this leaves in different groups are then compared with
a few other members of each of their nodes, in rounds that each draw new ones
and pass over what is joined by then. That connects most without forming all pairs.

Pages that share a template crowd a node though few of them are near copies. If
a full node still holds several groups, its members are compared by their rarest
shingles: of two sets that are similar enough, the rarest tenth or so always
have one in common, whatever else all members share.

Every row carries a sketch, three bits of each minwise token, so members of a
node that are not alike never become a pair. Pairs are confirmed on full sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.components import connected_components
from eventrisk.llm.tables import Scratch
from eventrisk.llm.words import hashed_words, mix, shingles, slices

SHINGLE = 5
SIMILARITY_PERCENT = 80
TREES = 10
LEVELS = 4
LEAF = 24                # nodes up to this size are compared exhaustively
PIVOTS = 3               # members drawn a round, with which the others of a larger node are compared
ROUNDS = 2
LEAST_AGREEMENT = 0.55   # of sketched tokens; sets of 0.8 similarity fall below it once in 100,000
STAR_LOT = 500           # partners confirmed against one document in a task
BROADCAST_IDS = 4_000_000  # up to so many ids are broadcast to pick texts (8 bytes each); more are joined by a shuffle
SLICE_BYTES = 1 << 19    # of text whose shingles a task holds at once
_U = np.uint64
_FIRST_BITS = sum(1 << 3 * k for k in range(TREES * LEVELS // 2))


def _sets(texts: pa.Array, size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text's distinct shingles, and all shingles with their bounds."""
    runs, bounds = shingles(*hashed_words(texts), size)
    return [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], runs, bounds


def _signed(batches: Iterator[pa.RecordBatch], size: int, functions: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, functions + 1, dtype=_U)) | _U(1)
    for batch in batches:
        for lo, hi in slices(batch.column(1), SLICE_BYTES):
            sets, runs, bounds = _sets(batch.column(1).slice(lo, hi - lo), size)
            filled = np.flatnonzero(np.diff(bounds))
            tokens = np.zeros((hi - lo, functions), np.uint32)
            for k, factor in enumerate(factors if len(filled) else []):
                tokens[filled, k] = mix(np.minimum.reduceat(runs * factor, bounds[filled])) >> _U(32)
            total = np.array([[s.sum(dtype=_U), mix(s + _U(1)).sum(dtype=_U)] for s in sets], _U).view(np.int64)
            minwise = pa.ListArray.from_arrays(
                pa.array(np.arange(hi - lo + 1, dtype=np.int32) * functions), pa.array(tokens.view(np.int32).ravel()))
            half = functions // 2
            bits = (tokens & np.uint32(7)).astype(_U) << np.tile(_U(3) * np.arange(half, dtype=_U), 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(total[:, 0]), pa.array(total[:, 1]), minwise,
                 *[pa.array(part.sum(axis=1, dtype=_U).view(np.int64)) for part in (bits[:, :half], bits[:, half:])]],
                ["doc_id", "n_shingles", "set_a", "set_b", "minwise", "sketch_1", "sketch_2"])


def agreement(a: Column, b: Column) -> Column:
    """The share of minwise tokens whose sketched bits agree in two rows with ``sketch_1`` and ``sketch_2``."""
    def differing(part: str) -> Column:
        x = a[part].bitwiseXOR(b[part])
        some = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(some.bitwiseAND(F.lit(_FIRST_BITS)))
    return 1 - (differing("sketch_1") + differing("sketch_2")) / (TREES * LEVELS)


def share_path(a: Column, b: Column) -> Column:
    """Whether all sketched tokens of some tree agree in two rows with ``sketch_1`` and ``sketch_2``."""
    trees = [(part, ((1 << 3 * LEVELS) - 1) << 3 * LEVELS * t) for part in ("sketch_1", "sketch_2") for t in range(TREES // 2)]
    same = [a[part].bitwiseXOR(b[part]).bitwiseAND(F.lit(tree)) == 0 for part, tree in trees]
    return functools.reduce(Column.__or__, same)


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by lot, each lot's first row being the document the others are compared with."""
    lot, first, first_set = None, None, None
    for batch in batches:
        for lo, hi in slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(lo, hi - lo)
            a, b = [], []
            for key, doc, own in zip(zip(part["center"].to_pylist(), part["lot"].to_pylist()), part["doc"].to_pylist(),
                                     _sets(part["text"], size)[0]):
                if key != lot:
                    lot, first, first_set = key, doc, own
                    continue
                both = len(np.intersect1d(first_set, own, assume_unique=True))
                if 100 * both >= percent * (len(first_set) + len(own) - both):
                    a.append(first)
                    b.append(doc)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _texts_of(ids: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One ``text`` for each ``doc`` of the stored table of distinct ids."""
    few = ids.count() <= BROADCAST_IDS
    return scratch.keep(docs.select(F.col("doc_id").alias("doc"), "text").join(F.broadcast(ids) if few else ids, "doc")
                        .dropDuplicates(["doc"]))


def confirm_links(pairs: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough.

    The partners of one document are dealt out in lots, each with a copy of
    that document, so a document with many partners is no single task's work.
    """
    texts = _texts_of(scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()), docs, scratch)
    lots = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / STAR_LOT).cast("int").alias("lots"))
    partners = pairs.join(lots, "a").select(
        F.col("a").alias("center"), F.pmod(F.xxhash64("b"), F.col("lots")).cast("int").alias("lot"), F.col("b").alias("doc"),
        F.lit(1).alias("place"))
    centers = lots.select(F.col("a").alias("center"), F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"),
                          F.col("a").alias("doc"), F.lit(0).alias("place"))
    rows = partners.unionByName(centers).join(texts, "doc")
    return scratch.keep(rows.repartition("center", "lot").sortWithinPartitions("center", "lot", "place")
                        .select("center", "lot", "doc", "text")
                        .mapInArrow(lambda batches: _confirmed(batches, size, percent), "a long, b long"))


def _alike(a: Column, b: Column) -> Column:
    return agreement(a, b) >= LEAST_AGREEMENT


def candidate_pairs(members: DataFrame, scratch: Scratch, trees: int = TREES, levels: int = LEVELS,
                    leaf: int = LEAF) -> tuple[DataFrame, DataFrame]:
    """Pairs of alike documents that meet in a small node or with the first member of a large one, and the large nodes.

    The pairs are ``a`` < ``b`` and ``agree``, the share of their minwise
    tokens that seem equal. The second table has a ``row`` for each member of
    large nodes and its ``nodes``, at most one a tree and level: each ``node`` and
    whether it is ``full``, that is, not split further.
    """
    branches = F.array(*[F.struct(F.lit(t).alias("tree"), F.slice("minwise", t * levels + 1, levels).alias("tokens"))
                         for t in range(trees)])
    row = F.struct(F.col("doc_id").alias("doc"), "sketch_1", "sketch_2").alias("row")
    rest = members.select(row, F.explode(branches).alias("branch"))
    found, crowded = [], []
    for depth in range(1, levels + 1):
        at = rest.withColumn("node", F.xxhash64("branch.tree", F.slice("branch.tokens", 1, depth)))
        placed = scratch.keep(at.join(at.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1), "node"))
        small, large = placed.filter(F.col("n") <= leaf), placed.filter(F.col("n") > leaf)
        side = lambda name: small.select("node", F.col("row").alias(name))
        found.append(side("a").join(side("b"), "node").filter((F.col("a.doc") < F.col("b.doc")) & _alike(F.col("a"), F.col("b"))))
        first = large.groupBy("node").agg(F.min("row").alias("a"))
        found.append(large.join(first, "node").withColumnRenamed("row", "b").filter(
            (F.col("a.doc") < F.col("b.doc")) & _alike(F.col("a"), F.col("b"))))
        crowded.append(large.select("row", F.struct("node", F.lit(depth == levels).alias("full")).alias("at")))
        rest = large.select("row", "branch")
    pairs = functools.reduce(DataFrame.unionByName, [f.select("a", "b") for f in found]).select(
        F.col("a.doc").alias("a"), F.col("b.doc").alias("b"), agreement(F.col("a"), F.col("b")).alias("agree")).distinct()
    places = functools.reduce(DataFrame.unionByName, crowded).groupBy("row").agg(F.collect_list("at").alias("nodes"))
    return pairs, places


def _members(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of each large ``node``, a ``row`` with its ``group``; groups are looked up once a document."""
    row = F.struct("row.*", F.coalesce("component", "row.doc").alias("group")).alias("row")
    return crowded.join(groups, F.col("row.doc") == F.col("id"), "left").select(row, F.inline("nodes"))


def pairs_between_groups(crowded: DataFrame, groups: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Pairs ``a`` < ``b`` of alike members of large nodes and members drawn from these, if in different groups.

    ``groups`` gives the ``component`` of linked ids. Of the members drawn, each
    document keeps the one most like it, and those it shares no whole path of a
    tree with. The others are left to the last node of that path, where pairs are
    compared anyway; a page of a common template would have them in every node.
    """
    members = scratch.keep(_members(crowded, groups).drop("full"))
    drawn = [F.min_by("row", F.xxhash64("row.doc", "node", F.lit(seed * PIVOTS + k))) for k in range(PIVOTS)]
    # A node whose members are one group already has nothing left to link.
    pivots = members.groupBy("node").agg(
        F.array_distinct(F.array(*drawn)).alias("pivots"), F.min("row.group").alias("low"), F.max("row.group").alias("high")
    ).filter("low < high").select("node", "pivots")
    row = F.col("row")
    apart = F.filter("pivots", lambda p: (p["group"] != row["group"]) & _alike(p, row))
    rated = F.transform(apart, lambda p: F.struct(
        agreement(p, row).alias("agree"), p["doc"].alias("doc"), share_path(p, row).alias("compared")))
    met = members.join(pivots, "node").select(row["doc"].alias("doc"), rated.alias("met")).filter(F.size("met") > 0)
    partners = met.groupBy("doc").agg(
        F.max(F.array_max("met"))["doc"].alias("closest"),
        F.flatten(F.collect_set(F.filter("met", lambda m: ~m["compared"])["doc"])).alias("others"))
    return partners.select("doc", F.explode(F.array_union(F.array("closest"), "others")).alias("partner")).select(
        F.least("doc", "partner").alias("a"), F.greatest("doc", "partner").alias("b")).distinct()


def _listed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch["text"], SLICE_BYTES):
            part = batch.slice(lo, hi - lo)
            sets = _sets(part["text"], size)[0]
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["doc", "tokens"])


def pairs_by_rare_shingles(crowded: DataFrame, groups: DataFrame, docs: DataFrame, size: int, percent: int,
                           scratch: Scratch) -> DataFrame:
    """All pairs ``a`` < ``b`` in different groups that can be similar enough, among members of full nodes of several groups.

    Each set is put in one order, rarest shingle first. If the first one that
    two sets have in common comes late in either, too few are left to be
    common. So only a set's first shingles are looked up, and the smaller set
    of a pair needs fewer (its ``leads``) than the larger.
    """
    members = scratch.keep(_members(crowded, groups).filter("full").select("node", "row.*"))
    apart = members.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    members = scratch.keep(members.join(apart, "node").select("doc", "sketch_1", "sketch_2", "group").distinct())
    sets = scratch.keep(_texts_of(members.select("doc"), docs, scratch).select("doc", "text").mapInArrow(
        lambda batches: _listed(batches, size), "doc long, tokens array<long>"))
    each = sets.select("doc", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    shared = each.groupBy("token").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    ordered = each.join(shared, "token").groupBy("doc").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("docs", "token"))).alias("shared"))
    # Shingles of one document alone come first in the order, but match nothing.
    alone = F.col("n") - F.size("shared")
    first = F.greatest(F.floor(F.col("n") * (100 - percent) / 100) - alone + 1, F.lit(0)).cast("int")
    about = ["doc", "sketch_1", "sketch_2", "group", "n"]
    rows = ordered.join(members, "doc").select(
        *about, alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("at", "s")).select(
        *about, F.col("s.token").alias("token"), (F.col("n") - F.col("alone") - F.col("at")).alias("left"))
    rows = scratch.keep(rows.withColumn("leads", (100 + percent) * F.col("left") >= 2 * percent * F.col("n")))
    # Every pair has a member outside the token's largest group, so that group is never paired with itself.
    largest = (rows.groupBy("token", "group").agg(F.count(F.lit(1)).alias("docs"), F.max("leads").alias("leads"))
               .groupBy("token").agg(F.max_by("group", "docs").alias("largest"), F.count(F.lit(1)).alias("groups"), F.max("leads").alias("leads"))
               .filter("groups > 1 and leads").select("token", "largest"))
    rows = scratch.keep(rows.join(largest, "token").withColumn("inside", F.col("group") == F.col("largest")).drop("largest"))
    side = lambda name, which: rows.filter(which).select("token", F.struct("doc", "n", "left", "group", "sketch_1", "sketch_2").alias(name))
    x, y = F.col("x"), F.col("y")
    fits = ((x["group"] != y["group"]) & (F.struct(x["n"], x["doc"]) < F.struct(y["n"], y["doc"]))
            & ((100 + percent) * F.least(x["left"], y["left"]) >= percent * (x["n"] + y["n"])) & _alike(x, y))
    pairs = [side("x", a).join(side("y", b), "token").filter(fits) for a, b in (("leads and not inside", "true"), ("leads and inside", "not inside"))]
    return pairs[0].unionByName(pairs[1]).select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near copies of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Letters
    A-Z count as a-z. Documents are linked if the Jaccard similarity of their
    sets of ``shingle``-word shingles is at least ``percent`` per cent; a
    shorter text is one shingle. One row per document: ``n_shingles`` (distinct),
    ``component_id`` (the smallest id it reaches over links) and ``kept``,
    true for one document of each group. Null and empty texts have no shingles
    and are linked with nothing, rows without an id neither. Rows that repeat
    an id and text share a group and are all kept or none.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = scratch.keep(docs.mapInArrow(
        lambda batches: _signed(batches, shingle, TREES * LEVELS),
        "doc_id long, n_shingles long, set_a long, set_b long, minwise array<int>, sketch_1 long, sketch_2 long"))
    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = scratch.keep(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("class_id")))
    members = linkable.select("doc_id", "minwise", "sketch_1", "sketch_2").dropDuplicates(["doc_id"]).join(
        classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id")
    members = scratch.keep(members)

    pairs, crowded = map(scratch.keep, candidate_pairs(members, scratch))
    docs = docs.filter(F.col("doc_id").isNotNull())

    # First each document's link to its smallest likely partner; then only pairs that this left apart.
    likely = pairs.filter(F.col("agree") >= percent / 100).groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = confirm_links(likely, docs, shingle, percent, scratch)
    groups = connected_components(links, scratch)
    group = lambda side: groups.select(F.col("id").alias(side), F.col("component").alias(f"_{side}"))
    more = (pairs.join(likely, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
            .filter(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b"))
    for seed in range(ROUNDS):
        drawn = pairs_between_groups(crowded, groups, seed, scratch)
        more = scratch.keep(drawn if seed else more.unionByName(drawn).distinct())
        if more.isEmpty():
            break
        links = links.unionByName(confirm_links(more, docs, shingle, percent, scratch))
        groups = connected_components(links, scratch)
    rest = scratch.keep(pairs_by_rare_shingles(crowded, groups, docs, shingle, percent, scratch))
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(confirm_links(rest, docs, shingle, percent, scratch)), scratch)

    located = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.drop("minwise", "sketch_1", "sketch_2").join(located, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4)
