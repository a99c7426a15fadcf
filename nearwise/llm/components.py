"""Connected components of an edge list, computed by iterative hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.llm.salting import compute_salt, salted_aggregate
from nearwise.storage.scratch import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Return ``(node, component)`` for every node except the smallest in each component.

    ``edges`` has two long columns. A component's id is its smallest node id.

    Each iteration redirects the edge from a node to its smallest neighbour to that neighbour's own
    smallest neighbour. The node's other edges are replaced by edges between the smallest neighbours
    of their endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). The edge count never grows, and path lengths halve. The algorithm converges
    when every edge points to a root node.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    directed_edges = directed_edges.filter("node != parent").distinct()
    parent_edges, totals = work.store_with_totals(directed_edges, moved=F.count("*"))
    while totals["moved"]:
        parent_edges, totals = work.store_with_totals(
            _propagate_parents(parent_edges), moved=F.count_if("moved")
        )
    return parent_edges.select(
        "node", F.col("parent").alias("component")
    ).dropDuplicates(["node"])


def _propagate_parents(edges: DataFrame) -> DataFrame:
    salted = edges.select(
        "node", "parent", compute_salt("node", "parent").alias("salt")
    )
    endpoints = salted.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent", "salt"
    )
    min_parents = salted_aggregate(endpoints, ["end"], low=F.min("parent"))
    joined = salted.join(
        min_parents.toDF("node", "salt", "own"), ["node", "salt"], "left"
    )
    joined = joined.join(
        min_parents.toDF("parent", "salt", "above"), ["parent", "salt"], "left"
    )
    return joined.selectExpr(
        "if(parent = own, node, greatest(own, above)) AS node",
        "least(own, above) AS parent",
        "parent != own OR parent != above AS moved",
    ).filter("node != parent")
