"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and
beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from shelfcast.operators.joins import with_group_aggregates
from shelfcast.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of ``pairs``, an edge list with two id columns.

    Returns ``doc_id`` and ``component_id``, the smallest reachable id. That smallest id has no row
    of its own. No iteration increases the edge count, the number of iterations is logarithmic in
    the longest path, and a node's neighbours are never collected in a single task.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("other")
    )
    edges = _stored(edges)
    while not _is_star_forest(edges):
        edges = _stored(_small_star(materialize(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("other")).distinct())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], spread_by="other", least=(F.min, "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.union(edges.select("other", "node")))
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return larger_neighbours.select("other", least("node", "least")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(edges).select(source, "least").toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    ends = edges.select(posexplode(array("other", "node")).alias("points_down", "id"))
    nodes = ends.groupBy("id").agg(
        F.max("points_down").alias("down"), count("*").alias("degree")
    )
    return nodes.filter((col("down") == 1) & (col("degree") > 1)).count() == 0
