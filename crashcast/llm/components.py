"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` (columns ``a`` and ``b``) mention.

    Returns ``node`` and ``root``, the smallest node of its component.  Nodes
    are re-attached to their smallest neighbour, first those above them and then
    those below, until every component is a star.  A node with very many links
    is never gathered: its minimum is pre-aggregated and joined back.  Every
    round is a checkpoint, so that a lost executor costs one round at most.
    An empty table gives an empty result.
    """
    links = _downward(links).checkpoint()
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both), "a")
                 .where("b > a").select(F.col("b").alias("a"), F.least("a", "root").alias("b")))
        large = large.distinct()
        small = large.join(_smallest_neighbour(large), "a")
        links = _downward(small.select("a", F.col("root").alias("b"))
                          .union(small.select(F.col("b").alias("a"), F.col("root").alias("b")))).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))
