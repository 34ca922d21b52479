"""Connected components of a link table, by repeated contraction.

Each round points every node at its smallest neighbour, follows the pointers
to their ends, and keeps only links between different ends.  A star collapses
in one round, and the number of nodes with links at least halves each time.
All tables stay on the cluster; joins run between checkpointed tables, so
adaptive execution can split a hub with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.execution import frozen


def ends(parent: DataFrame) -> DataFrame:
    """Follow ``node -> up`` pointers, which always decrease, to their ends.

    Pointers that have reached their end rest while longer chains go on.
    """
    done, going = parent.filter("node = up"), parent.filter("node != up")
    while True:
        above = done.union(going).select(F.col("node").alias("up"), F.col("up").alias("upper"))
        jumped = frozen(going.join(above, "up").select("node", F.col("upper").alias("up"),
                                                       (F.col("upper") != F.col("up")).alias("moved")))
        done = done.union(jumped.filter("NOT moved").select("node", "up"))
        going = jumped.filter("moved").select("node", "up")
        if going.isEmpty():
            return done


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that links reach.  Links to NULL or to
    the node itself say nothing; an empty table gives an empty result.
    """
    links = frozen(links.select("a", "b").filter("a != b").distinct())
    found = None
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.least("a", "b").alias("up")),
                                              F.struct(F.col("b").alias("node"), F.least("a", "b").alias("up"))))
                            .alias("x")).select("x.*")
        parent = ends(frozen(both.groupBy("node").agg(F.min("up").alias("up"))))
        a = parent.select(F.col("node").alias("a"), F.col("up").alias("ua"))
        b = parent.select(F.col("node").alias("b"), F.col("up").alias("ub"))
        half = frozen(links.join(a, "a").select("ua", "b"))
        links = frozen(half.join(b, "b").filter("ua != ub")
                       .select(F.col("ua").alias("a"), F.col("ub").alias("b")).distinct())
        if found is None:
            found = parent.select("node", F.col("up").alias("component"))
        else:
            moved = parent.select(F.col("node").alias("component"), "up")
            found = frozen(found.join(moved, "component", "left")
                           .select("node", F.coalesce("up", "component").alias("component")))
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
