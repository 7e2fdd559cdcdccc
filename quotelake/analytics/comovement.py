"""Price co-movement: correlated pairs, sector clusters, factor loadings and market betas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import find_connected_components
from quotelake.operators.correlation import ReturnTiles
from quotelake.operators.factor import compute_leading_factor
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.operators.series import (
    RETURN_LIMIT,
    compute_hourly_returns,
    pack_returns,
)
from quotelake.runtime import freeze

MIN_HOURS = 24


def find_correlated_pairs(
    facts: DataFrame, min_correlation: float = 0.8, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Return all key pairs whose returns reach `min_correlation` over their overlapping hours."""
    return _tiles(facts, min_hours).pairs(min_correlation)


def cluster_sectors(
    facts: DataFrame, min_correlation: float = 0.7, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Cluster all keys with enough returns into connected components of the correlation graph."""
    tiles = _tiles(facts, min_hours)
    edges = freeze(tiles.links(min_correlation))
    components = find_connected_components(edges.select("symbol_key", "reaches"))
    nodes = (
        tiles.series.select("symbol_key", F.lit(0).alias("link_count"))
        .unionByName(edges.drop("reaches"))
        .groupBy(F.col("symbol_key").alias("node"))
        .agg(F.sum("link_count").alias("link_count"))
    )
    members = components.attach(nodes, "left").select(
        F.col("node").alias("symbol_key"),
        F.coalesce("root", "node").alias("group_key"),
        "link_count",
    )
    group_sizes = components.rows.groupBy(F.col("root").alias("group_key")).count()
    size_lookup = Lookup(group_sizes, ["group_key"], weight="count")
    return size_lookup.attach(members, "left").select(
        "symbol_key",
        "group_key",
        F.coalesce("count", F.lit(1)).alias("group_size"),
        "link_count",
    )


def compute_factor_loadings(
    facts: DataFrame, min_returns: int = MIN_HOURS
) -> DataFrame:
    """Compute each key's loading on the leading factor of hourly returns."""
    return compute_leading_factor(
        pack_returns(compute_hourly_returns(facts, RETURN_LIMIT), min_returns)
    )


def compute_market_betas(facts: DataFrame, min_returns: int = MIN_HOURS) -> DataFrame:
    """Fit a least-squares regression of each key's returns on the mean return of all keys."""

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    returns = freeze(compute_hourly_returns(facts, RETURN_LIMIT))
    market = returns.groupBy("hour_no").agg(
        F.avg("log_return").alias("market"), row_weight()
    )
    return (
        Lookup(market, ["hour_no"])
        .attach(returns)
        .groupBy("symbol_key")
        .agg(
            F.count("*").alias("return_count"),
            F.regr_slope("log_return", "market").alias("beta"),
            F.regr_intercept("log_return", "market").alias("alpha"),
            F.when(has_variance("log_return"), F.regr_r2("log_return", "market")).alias(
                "r_squared"
            ),
            has_variance("market").alias("has_slope"),
        )
        .filter(F.col("has_slope") & (F.col("return_count") >= min_returns))
        .drop("has_slope")
    )


def _tiles(facts: DataFrame, min_hours: int) -> ReturnTiles:
    return ReturnTiles(
        pack_returns(compute_hourly_returns(facts), min_hours), min_hours
    )
