"""Connected components of a graph given as a table of links.

Links are rewritten into stars by alternating two steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond"): every node's larger
neighbours, then its smaller ones, are attached to its smallest neighbour.
The number of links never grows, and the rounds needed grow with the logarithm
of the component's size, not with its diameter.

Each step looks up the smallest neighbour of a link's end.  The lookup table
is stored first, so that adaptive execution can split a node with very many
links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare.plans.session import materialize


def _attach(links: DataFrame, node: str, other: str) -> DataFrame:
    """Links from each ``other`` of a node, and from the node, to the smallest end among them."""
    lowest = materialize(
        links.groupBy(F.col(node).alias("_hub")).agg(F.min(other).alias("_least"))
        .select("_hub", F.least("_hub", "_least").alias("_least"))
    )
    moved = links.join(lowest, links[node] == lowest["_hub"]).select(F.col(other).alias("node"), F.col("_least").alias("root"))
    return moved.union(lowest.select("_hub", "_least")).filter("node != root")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path, for each node that isn't its own root.

    ``links`` has two columns of ends, in any order and with repeats.
    """
    a, b = links.columns
    stars = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node != root").distinct()
    )
    before = _state(stars)
    while before[0]:
        both = stars.union(stars.select("root", "node"))
        larger = _attach(both, "node", "root").filter("node > root").distinct()
        stars = materialize(_attach(larger, "node", "root").distinct())
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars
