"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.common import stored


def _stars(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a``, and ``a`` itself, to the smallest of them all."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    linked = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return linked.unionByName(own).filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges ``(a, b)``: ``node``, ``component``.

    ``component`` is the smallest node reachable.  Nodes without an edge to
    another node do not appear.  Every round hooks each node's larger neighbours,
    then its smaller ones, onto the smallest node near it, until each component is
    one star; the number of rounds grows with the logarithm of the longest path.
    Minima are pre-aggregated before each shuffle and no component is gathered in
    one place.  Rounds are written to the shared folder.
    """
    stars = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b")
        .distinct(),
        "components",
    )
    before = None
    while True:
        # A star forest maps every node to one smaller node and stays as it is.
        mark = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = mark
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("a", "least"))
        larger = (
            both.join(least, "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        stars = stored(_stars(larger), "components")
