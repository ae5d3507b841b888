"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.llm.corpus import join_skewed_aggregates, materialise


def _select_edges(rows: DataFrame, node_col: str, root_col: str) -> DataFrame:
    return rows.select(F.col(node_col).alias("node"), F.col(root_col).alias("root"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), "node").alias("least")
    )
    return join_skewed_aggregates(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.union(_select_edges(edges, "root", "node")))
    return _select_edges(
        neighbours.filter(F.col("root") > F.col("node")), "root", "least"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "root")).alias("member"), "least"
    )
    return _select_edges(new_edges, "member", "least").filter(
        F.col("node") != F.col("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum id in its component.

    Roots have no row of their own. Neighbours are aggregated rather than collected, so there is no
    limit on node degree. A chain of n nodes converges in about log n iterations.
    """
    edges = id_pairs.select(
        F.greatest(*id_pairs.columns).alias("node"),
        F.least(*id_pairs.columns).alias("root"),
    )
    edges = materialise(
        edges.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)).distinct(), "links")
    return edges
