"""Connected components of a graph given as pairs of node ids.

Every round turns the edges towards smaller ids twice: first each node hands its
larger neighbours to its smallest one, then its smaller neighbours.  Paths shrink
by a constant factor, so the rounds grow with the logarithm of the longest path.
Both steps are aggregations and joins of edges; no node's neighbours are ever
gathered in one place, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.operators.lineage import cut_lineage


#: Edges that one task reads.
TASK_EDGES = 1_000_000


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Replace node - neighbour by neighbour - smallest neighbour of the node (itself included)."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("smallest")).select("node", F.least("node", "smallest").alias("smallest"))
    joined = edges.join(smallest, "node")
    return joined.select(F.col("other").alias("node"), F.col("smallest").alias("other")).union(joined.select("node", F.col("smallest").alias("other")))


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller id."""
    return edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every id in the two columns of ``pairs``.

    ``component`` is the smallest id that can be reached.  Pairs with a null are
    ignored; a pair of equal ids only adds its node.
    """
    first, second = pairs.columns[:2]
    pairs = pairs.select(F.col(first).cast("long").alias("node"), F.col(second).cast("long").alias("other")).dropna()
    alone = pairs.where("node = other").select("node")
    edges = cut_lineage(_directed(pairs))
    state = (edges.count(),)
    while True:
        tasks = -(-max(1, state[0]) // TASK_EDGES)  # few edges need few tasks, and leave few shuffle files
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("other", "node"))
        smallest = both.groupBy("node").agg(F.min("other").alias("smallest")).select("node", F.least("node", "smallest").alias("smallest"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        towards = _directed(larger.coalesce(tasks)).coalesce(tasks)
        edges = cut_lineage(_directed(_to_smallest(towards).coalesce(tasks)).coalesce(tasks))
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    ends = edges.select("node", F.col("other").alias("component"))
    roots = edges.select(F.col("other").alias("node")).union(alone)
    return ends.union(roots.distinct().join(ends, "node", "left_anti").withColumn("component", F.col("node")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a row-to-key graph with its component.

    ``edges`` has columns ``node`` (bigint row id) and ``key`` (any type, non-NULL);
    rows are linked when they share a key.  Each is tied to the smallest row of its
    key, so a popular key gives as many pairs as rows.  Returns ``node, component``
    for every node of ``edges``; nodes without keys must be added by the caller.
    """
    smallest = edges.groupBy("key").agg(F.min("node").alias("smallest"))
    return components_of_pairs(edges.join(smallest, "key").select("node", "smallest"))
