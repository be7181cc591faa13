"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.sources.scratch import materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_exprs(smallest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's smallest neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _find_min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        *aliased_exprs(unsettled="bool_or(is_leaf) AND count(*) > 1")
    )
    return nodes.where("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest node in that component.

    `edges` has two columns. The smallest nodes themselves are omitted from the output. This is the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    with aggregates instead of adjacency lists, so high-degree nodes are distributed across tasks.
    """
    pairs = edges.toDF("a", "b").where("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Follow `parent` links from each `node` to its root, returned as `origin`.

    Also returns the path length `n_links` and total `weight`. Each node must have at most one
    parent, and links must be acyclic. Pointer jumping doubles the distance covered per iteration.
    """
    paths = materialize(
        links.selectExpr("*", "parent AS origin", "1 AS n_links", "true AS moved")
    )
    while not paths.where("moved").isEmpty():
        ancestor_paths = paths.selectExpr(
            "node AS origin", "struct(origin, n_links, weight) AS onward"
        )
        paths = materialize(
            lookup(paths, ancestor_paths, ["origin"], "left").selectExpr(
                "node",
                "parent",
                "coalesce(onward.origin, origin) AS origin",
                "n_links + coalesce(onward.n_links, 0) AS n_links",
                "weight + coalesce(onward.weight, 0) AS weight",
                "onward IS NOT NULL AS moved",
            )
        )
    return paths.drop("moved")
