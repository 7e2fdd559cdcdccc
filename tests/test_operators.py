"""Tests that compare the distributed operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.analytics import trends
from quotelake.analytics.queries import market_factor_loadings
from quotelake.operators.components import find_connected_components
from quotelake.operators.correlation import ReturnTiles
from quotelake.operators.factor import compute_leading_factor
from quotelake.operators.lookup import Lookup
from quotelake.operators.sequences import find_runs
from quotelake.operators.series import compute_hourly_returns
from quotelake.operators.similarity import find_similar_names
from quotelake.runtime import session_settings
from quotelake.sources.snapshot import minute_facts
from tests.support import at, row_multiset, make_fact, make_facts_df, make_df

PACKED_RETURNS_SCHEMA = "symbol_key long, hours array<int>, returns array<double>"
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_packed_returns_df(spark, matrix: pd.DataFrame):
    columns = (matrix[key].dropna() for key in matrix)
    return make_df(
        spark,
        PACKED_RETURNS_SCHEMA,
        [(c.name, c.index.tolist(), c.tolist()) for c in columns],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_matches_plain_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 5, F.col("id") % 2000)
    df = spark.range(0, 6000, numPartitions=8).withColumn("key", join_key)
    labels_df = spark.range(0, 2000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert row_multiset(Lookup(labels_df, ["key"]).attach(df, how)) == row_multiset(
            df.join(labels_df, "key", how)
        )


def test_shuffled_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=8).withColumn("key", F.col("id") * 0)
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = Lookup(spark.range(5).toDF("key"), ["key"]).attach(df)
        assert max(row_multiset(joined_df, F.spark_partition_id()).values()) <= 4000


def test_runs_continue_across_days(spark):
    rng = random.Random(1)
    rows, expected = [], Counter()
    for key, flip_probability in enumerate([0.0, 0.02, 0.3, 0.9]):
        series, value = [], 0
        for minute in sorted(rng.sample(range(0, 40_000, 60), 120)):
            value ^= rng.random() < flip_probability
            series.append((key, at(minute), value))
        rows += series
        for _, run in groupby(series, lambda row: row[2]):
            times = [time for _, time, _ in run]
            expected[key, times[0], times[-1], len(times)] = int(len(times) >= 2)
    rows = make_df(spark, "key int, time timestamp_ntz, value int", rows)
    runs_df = find_runs(rows, ["key"], "time", "value", keep=F.col("length") >= 2)
    assert row_multiset(runs_df, "key", "first_time", "last_time", "length") == expected


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [*zip(path_nodes, path_nodes[1:]), *[(300, n) for n in range(200, 300)]]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    nodes_df = find_connected_components(make_df(spark, "a int, b int", edges)).rows
    roots = dict(nodes_df.select("node", "root").collect())
    components = (range(100), range(200, 301), range(400, 403))
    assert roots == {
        node: component[0] for component in components for node in component
    }


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_similar_names_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    names = {"", "ab", "abc", "ABC", "abcd", "aaaa", "aaa", "🚀🚀🚀", "🚀🚀🚀🚀"}
    for length in [*range(3, 30), *range(44, 100, 2), 400]:
        name = "".join(rng.choices("abcdefgH é", k=length))
        for _ in range(6):
            names.add(name)
            edit_pos = rng.randrange(len(name) + 1)
            insertion = rng.choice(["", "h", "xy"])
            num_deleted = rng.randrange(length // 8 + 2)
            name = name[:edit_pos] + insertion + name[edit_pos + num_deleted :]
    trigrams = {
        n: {n.lower()[i : i + 3] for i in range(len(n) - 2)}
        for n in names
        if len(n) > 2
    }
    expected = Counter(
        (a, b, similarity)
        for a, b in combinations(sorted(trigrams), 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= threshold
    )
    names_df = make_df(spark, "name string", zip([*names, "abc", None]))
    assert row_multiset(find_similar_names(names_df, threshold)) == expected


def test_tiled_correlations_match_pandas(spark):
    rng = np.random.default_rng(4)
    sector_returns = rng.normal(size=(5000, 3))
    matrix = pd.DataFrame(np.nan, index=range(-200, 4800), columns=range(60))
    for key in matrix:
        start = rng.integers(0, 400)
        hours = np.arange(start, start + rng.choice([30, 60, 300, 4500]))
        hours = hours[rng.random(len(hours)) < 0.9]
        matrix.iloc[hours, key] = sector_returns[hours, key % 3] + rng.normal(
            0, 0.5, len(hours)
        )
    matrix[60], matrix[61], matrix[62] = 0.0, 0.1, 1 + 1e-9 * sector_returns[:, 0]
    correlations = matrix.corr(min_periods=24)
    not_null = matrix.notna()
    expected = {
        (a, b, (not_null[a] & not_null[b]).sum()): correlations[a][b]
        for a, b in combinations(matrix, 2)
        if correlations[a][b] >= 0.8
    }
    tiles = ReturnTiles(
        create_packed_returns_df(spark, matrix), min_hours=24, block_keys=6
    )
    pairs = tiles.pairs(0.8).collect()
    assert len(pairs) == len(expected) > 100
    assert {pair[:3]: pair.correlation for pair in pairs} == pytest.approx(
        expected, rel=1e-5
    )
    degrees = tiles.links(0.8).groupBy("symbol_key").sum("link_count").collect()
    assert dict(degrees) == Counter(key for pair in expected for key in pair[:2])


def test_block_size_is_bounded_by_return_count_for_long_series(spark):
    lengths = [30] * 400 + [1000] * 40
    rows = [
        (key, list(range(length)), [0.0] * length) for key, length in enumerate(lengths)
    ]
    blocks_df = ReturnTiles(
        make_df(spark, PACKED_RETURNS_SCHEMA, rows), 24, block_returns=3000
    ).blocks()
    block_sizes = [size for _, size in blocks_df.groupBy("block").sum("size").collect()]
    assert sum(block_sizes) == sum(lengths) and max(block_sizes) < 3000 + 1000


def assert_is_leading_factor(loadings_df, matrix: pd.DataFrame):
    result = loadings_df.toPandas().set_index("symbol_key").sort_index()
    assert result.return_count.to_dict() == matrix.count().to_dict()
    dense = matrix.fillna(0).to_numpy()
    vector = result.loading.to_numpy()
    eigenvalue = np.sum((dense @ vector) ** 2)
    assert vector @ vector == pytest.approx(1, abs=1e-12) and vector.sum() >= 0
    assert eigenvalue >= 0.99999 * np.linalg.norm(dense, 2) ** 2
    explained_share = eigenvalue / np.sum(dense**2)
    assert result.explained_share.tolist() == pytest.approx(
        [explained_share] * len(result)
    )


@pytest.mark.parametrize("shape", [(200, 150), (3, 5), (40, 1)])
def test_leading_factor_on_noise_without_dominant_component(spark, shape):
    rng = np.random.default_rng(5)
    matrix = pd.DataFrame(rng.normal(size=shape)).mask(rng.random(shape) < 0.1)
    assert_is_leading_factor(
        compute_leading_factor(create_packed_returns_df(spark, matrix).coalesce(2)),
        matrix,
    )


def test_leading_factor_on_sample_data(spark, sample):
    returns = compute_hourly_returns(minute_facts(spark, sample)).toPandas()
    matrix = returns.pivot(index="hour_no", columns="symbol_key", values="log_return")
    matrix = matrix.loc[:, matrix.count() >= 24].clip(-0.1, 0.1)
    assert_is_leading_factor(market_factor_loadings(spark, sample), matrix)


def test_leading_factor_is_empty_for_all_zero_returns(spark):
    assert compute_leading_factor(
        create_packed_returns_df(spark, pd.DataFrame(np.zeros((30, 2))))
    ).isEmpty()


def test_ema_matches_pandas_on_long_series_with_steep_drop(spark):
    prices = pd.Series(np.random.default_rng(6).uniform(1, 2, 6000))
    prices[200:] *= 1e-15
    facts_df = make_facts_df(
        spark,
        [make_fact(1, at(120 * step), price) for step, price in enumerate(prices)],
    )
    smoothed = trends.smoothed_closes(facts_df).orderBy("hour_start").toArrow()
    for name, alpha in trends.EMA_ALPHAS.items():
        expected = prices.ewm(alpha=alpha, adjust=False).mean()
        np.testing.assert_allclose(smoothed[name], expected, rtol=1e-11)
