"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows and path lengths shrink geometrically, so no iteration limit is needed.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.lookup import Lookup
from quotelake.runtime import freeze


def find_connected_components(edges: DataFrame) -> Lookup:
    """Return a lookup from each linked `node` to its `root`, the smallest node in its component.

    `edges` has two columns of the same type, in any order. Duplicates and self-loops are ignored.
    """
    src, dst = edges.columns
    links = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        links = freeze(links.distinct())
        nodes = _find_min_neighbours(links)
        if not nodes.measured["unsettled"]:
            break
        links = step(links, nodes)
    return nodes


def _find_min_neighbours(links: DataFrame) -> Lookup:
    """Map each node to the minimum of itself and its neighbours.

    The algorithm has converged (`unsettled` is 0) once every component is a star.
    """
    endpoints = links.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("root"), F.count("*").alias("degree")
    )
    unconverged_count = F.count_if(
        (F.col("root") < F.col("node")) & (F.col("degree") > 1)
    )
    return Lookup(nodes, ["node"], weight="degree", unsettled=unconverged_count)


def _large_star(links: DataFrame, nodes: Lookup) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = nodes.attach(links.withColumnRenamed("low", "node"))
    return joined.select("high", F.col("root").alias("low"))


def _small_star(links: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = nodes.attach(links.withColumnRenamed("high", "node"))
    high = F.when(F.col("low") == F.col("root"), F.col("node")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("root").alias("low"))
