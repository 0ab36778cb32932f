"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.llm.tables import Scratch

JUMPS = 2


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``; direction and repeats do not
    matter. Each pass hooks every node to its smallest neighbour, shortens the
    chains that makes, and contracts what is joined, so the number of passes
    grows with the logarithm of the longest path.
    """
    edges = scratch.keep(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct())
    labels = scratch.keep(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                          .withColumn("component", F.col("id")))
    while not edges.isEmpty():
        hooked = (edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
                                                 F.struct(F.col("b").alias("node"), F.col("a").alias("to")))).alias("e"))
                  .groupBy("e.node").agg(F.min("e.to").alias("to")).select("node", F.least("node", "to").alias("to")))
        hooked = scratch.keep(hooked)
        for _ in range(JUMPS):
            further = hooked.select(F.col("node").alias("to"), F.col("to").alias("_next"))
            hooked = scratch.keep(hooked.join(further, "to").select("node", F.col("_next").alias("to")))
        move = lambda df, column: (df.join(hooked.select(F.col("node").alias(column), F.col("to").alias("_to")), column, "left")
                                   .withColumn(column, F.coalesce("_to", column)).drop("_to"))
        labels = scratch.keep(move(labels, "component"))
        edges = scratch.keep(move(move(edges, "a"), "b").filter(F.col("a") != F.col("b")).distinct())
    return labels
