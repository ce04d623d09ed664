"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint_dataframe, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two numeric columns. Alternating large-star and small-star steps
    (Kiveris et al., 2014) rewire the edges until each component is a star. This takes a
    polylogarithmic number of iterations even for long chains and never increases the edge count.
    """
    stars = checkpoint_dataframe(_canonicalise_edges(edges.toDF("node", "root")))
    while not _is_star_forest(stars):
        stars = checkpoint_dataframe(_small_star(_large_star(stars)))
    return stars


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    return (
        edges.where(F.col("node") != F.col("root"))
        .select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_upper").alias("down"), F.count("*").alias("all")
    )
    return degrees.where((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller.

    The edges of a large component converge on one endpoint, which skews the join key. Spark can
    split a skewed key across tasks only if the other side of the join is a table, not an aggregate.
    """
    min_neighbours = materialize_as_parquet(
        _min_neighbours(edges).withColumnRenamed("node", "root")
    )
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_edges = edges.join(_min_neighbours(edges), "node").select(
        F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
    )
    return _canonicalise_edges(rewired_edges)
