"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import cut, stored

LINKS_PER_TASK = 250_000


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has columns a and b; direction, repeats and self-loops do not matter, edges
    with a null end are ignored.  Alternates two steps until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller neighbours.  The
    graph shrinks to one star per component in a logarithmic number of rounds.  Each step's
    smallest neighbours are stored before they are joined to the links, so that adaptive
    execution can split a node that holds much of the graph.  The number of partitions follows
    that of the links, so late rounds on a shrunken graph do not write thousands of tiny files.
    """
    ends = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    stars = cut(ends.where("a is not null and b is not null and node <> to").distinct())
    before = None
    while True:
        digest = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if digest == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select(F.col("to"), F.col("to")).distinct())
        before = digest
        tasks = 1 + digest[0] // LINKS_PER_TASK
        stars = stars.coalesce(tasks)
        both = stars.union(stars.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("smallest"))
        larger = cut(both.join(stored(smallest.coalesce(tasks), "smallest"), "node").where("to > node")
                     .select(F.col("to").alias("node"), F.col("smallest").alias("to")).distinct().coalesce(tasks))
        smallest = stored(larger.groupBy("node").agg(F.min("to").alias("smallest")).coalesce(tasks), "smallest")
        smaller = (larger.join(smallest, "node").where("to <> smallest")
                   .select(F.col("to").alias("node"), F.col("smallest").alias("to")))
        stars = cut(smaller.union(smallest).distinct().coalesce(tasks))
