"""Splitting of facts into per-coin series when multiple coins share one key.

A coin's supply is nearly constant and its price moves gradually, so its facts form one
well-separated cluster in (log supply, log price) space. Facts are bucketed into the cells of a
fixed grid, and only the cells are clustered. The number of cells per key is bounded by the grid,
regardless of the key's row count or history length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import positive_or_null, log_bucket
from quotelake.operators.lookup import Lookup
from quotelake.operators.ticks import has_coin_identity
from quotelake.runtime import freeze

_CELL_KEYS = ["symbol_key", "supply_band", "price_band"]
_CLUSTER_KEYS = ["symbol_key", "supply_group", "price_group"]
# Bands are about 10% wide. Missing values get a sentinel band, far from all others.
_BAND, _NO_BAND = 0.1, -(10**6)
# Gaps of more bands than this separate clusters: about a third in supply, a factor of two in price.
_SUPPLY_GAP, _PRICE_GAP = 3, 7
# Other than the largest in its supply group, a cluster below this fact count, or below this share
# of the largest one's count, is treated as price outliers rather than a separate coin.
_LEAST_FACTS, _LEAST_SHARE = 4, 0.05


def split_shared_keys(facts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the facts of keys shared by multiple coins, each with its assigned `series_no`.

    A key's series are numbered from 1, largest first. `series_count` is at most the key's
    `coin_count`, and lower if a coin only changed its symbol or has no facts. The facts cannot map
    a series to a coin name, so each series includes its typical price and supply.
    """
    cell_lookup = _label_cells(facts, symbols)
    series_cols = [
        name for name in cell_lookup.rows.columns if name not in (*_CELL_KEYS, "facts")
    ]
    return cell_lookup.attach(_with_grid_cells(facts)).select(
        *facts.columns, *series_cols
    )


def with_series_no(facts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add `series_no` to all facts, defaulting to 1 for keys that map to a single coin."""
    labelled = _label_cells(facts, symbols).attach(_with_grid_cells(facts), "left")
    return labelled.select(
        *facts.columns, F.coalesce("series_no", F.lit(1)).alias("series_no")
    )


def _with_grid_cells(facts: DataFrame) -> DataFrame:
    bands = {"supply_band": _band("circulating_supply"), "price_band": _band("price")}
    return facts.withColumns(bands)


def _label_cells(facts: DataFrame, symbols: DataFrame) -> Lookup:
    """Build a lookup from each non-empty grid cell of a shared key to its series."""
    coins_by_key = symbols.filter(has_coin_identity()).distinct().groupBy("symbol_key")
    shared_keys = coins_by_key.agg(F.count("*").alias("coin_count")).filter(
        "coin_count > 1"
    )
    cells = _with_grid_cells(facts).groupBy(_CELL_KEYS).agg(F.count("*").alias("facts"))
    cells = freeze(cells.join(shared_keys, "symbol_key"))
    cells = _split_at_gaps(cells, ["symbol_key"], "supply", _SUPPLY_GAP)
    cells = _split_at_gaps(cells, ["symbol_key", "supply_group"], "price", _PRICE_GAP)
    clusters = cells.groupBy(*_CLUSTER_KEYS, "coin_count").agg(
        F.sum("facts").alias("facts"),
        _cluster_centroid("supply"),
        _cluster_centroid("price"),
    )
    labelled = cells.join(
        _assign_series(_select_series_clusters(clusters)), _CLUSTER_KEYS
    ).select(
        *_CELL_KEYS,
        "series.series_no",
        F.exp("series.price").alias("typical_price"),
        F.exp("series.supply").alias("typical_supply"),
        "series_count",
        "coin_count",
        "facts",
    )
    return Lookup(labelled, _CELL_KEYS, weight="facts")


def _band(measure: str) -> Column:
    return F.coalesce(log_bucket(positive_or_null(measure), _BAND), F.lit(_NO_BAND))


def _split_at_gaps(
    cells: DataFrame, partition_by: list[str], axis: str, max_gap: int
) -> DataFrame:
    """Add `<axis>_group`, incremented wherever consecutive bands differ by more than `max_gap`."""
    band = F.col(f"{axis}_band")
    band_window = Window.partitionBy(*partition_by).orderBy(band)
    is_new_group = band - F.lag(band).over(band_window) > max_gap
    group_id = F.count_if("is_parted").over(band_window)
    return cells.withColumn("is_parted", is_new_group).withColumn(
        f"{axis}_group", group_id
    )


def _cluster_centroid(axis: str) -> Column:
    """Aggregate a cluster's mean log value on one axis; null if its facts lack that value."""
    midpoint = (F.nullif(F.col(f"{axis}_band"), F.lit(_NO_BAND)) + 0.5) * _BAND
    return (F.sum(midpoint * F.col("facts")) / F.sum("facts")).alias(axis)


def _select_series_clusters(clusters: DataFrame) -> DataFrame:
    """Assign a `series_no` to the largest clusters that qualify as coins.

    If none qualify, use the key's largest cluster. A cluster with null supply whose price matches
    a cluster with known supply is treated as the same coin with a missing value.
    """
    size = F.when(F.isnotnull("price"), F.struct("facts", "price_group"))
    largest = F.max(size).over(Window.partitionBy("symbol_key", "supply_group"))
    min_facts = F.greatest(F.lit(_LEAST_FACTS), largest["facts"] * _LEAST_SHARE)
    is_eligible = F.isnotnull("price") & (
        (size == largest) | (F.col("facts") >= min_facts)
    )
    candidate_with_supply = F.when(
        F.col("is_solid") & F.isnotnull("supply"), F.struct("price")
    )
    is_duplicate = F.isnull("supply") & (
        _price_distance(F.col("twin")) <= _PRICE_GAP * _BAND
    )
    rank_window = Window.partitionBy("symbol_key").orderBy(
        F.desc("is_coin"), F.desc("facts"), "supply_group", "price_group"
    )
    rank = F.col("place")
    is_series = (rank == 1) | (F.col("is_coin") & (rank <= F.col("coin_count")))
    return (
        clusters.withColumn("is_solid", is_eligible)
        .withColumn(
            "twin",
            _nearest_candidate(candidate_with_supply, ["price"], _price_distance),
        )
        .withColumn("is_coin", F.col("is_solid") & ~is_duplicate.eqNullSafe(True))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("series_no", F.when(is_series, rank))
    )


def _assign_series(clusters: DataFrame) -> DataFrame:
    """Assign each cluster to a `series`.

    Prefer the cluster's own series, then the nearest by supply, then by price, then the first.
    """

    def supply_price_distance(other: Column) -> Column:
        is_different_group = other["supply_group"] != F.col("supply_group")
        supply_distance = F.when(
            is_different_group, F.abs(other["supply"] - F.col("supply"))
        )
        return F.struct(F.coalesce(supply_distance, F.lit(0.0)), _price_distance(other))

    key_window = Window.partitionBy("symbol_key")
    own_series = F.when(
        F.isnotnull("series_no"),
        F.struct("series_no", "supply_group", "supply", "price"),
    )
    has_supply = F.isnotnull("supply")
    has_price = F.isnotnull("price")
    by_supply = _nearest_candidate(
        F.when(has_supply, own_series), ["supply_group", "price"], supply_price_distance
    )
    by_price = _nearest_candidate(
        F.when(has_price, own_series), ["price"], _price_distance
    )
    series = F.coalesce(
        own_series,
        F.when(has_supply, by_supply),
        F.when(has_price, by_price),
        F.min(own_series).over(key_window),
    )
    return clusters.select(
        *_CLUSTER_KEYS,
        series.alias("series"),
        F.max("series_no").over(key_window).alias("series_count"),
    )


def _nearest_candidate(
    candidate: Column, order_by: list[str], distance: Callable[[Column], Column]
) -> Column:
    """Return the closer of the non-null candidates on either side, sorted per key by `order_by`."""
    neighbours = []
    for direction in (F.asc, F.desc):
        ordering = [
            direction(name) for name in (*order_by, "supply_group", "price_group")
        ]
        neighbour = F.last(candidate, True).over(
            Window.partitionBy("symbol_key").orderBy(*ordering)
        )
        neighbours.append(
            F.when(
                neighbour.isNotNull(),
                F.struct(distance(neighbour), neighbour.alias("offer")),
            )
        )
    return F.least(*neighbours)["offer"]


def _price_distance(other: Column) -> Column:
    return F.abs(other["price"] - F.col("price"))
