"""Tests for cluster-scale concerns: efficient query plans, large lookups and executor loss."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from quotelake.analytics import listing, market, trends
from quotelake.functions.clock import CRAWL_INTERVAL, timestamp_ntz_literal
from quotelake.models import anomalies
from quotelake.operators import pages
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.quality import prices, timeliness
from quotelake.quality.landing import damaged_lines
from quotelake.runtime import session_settings
from quotelake.sources.snapshot import minute_facts
from quotelake.sources.tables import Table
from tests.support import (
    NOON,
    at,
    row_multiset,
    list_data_files,
    make_fact,
    make_facts_df,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, mode="simple") -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


@pytest.mark.parametrize(
    "report",
    [
        trends.signed_changes,
        trends.on_grid,
        trends.candles,
        trends.moving_averages,
        trends.time_weighted_prices,
        trends.risk_summary,
        trends.smoothed_closes,
        market.top_movers,
        market.cap_ranking,
        market.breadth,
        market.hourly_overview,
        listing.retention,
        lambda facts_df: listing.detect_supply_changes(
            facts_df.withColumn("series_no", F.lit(1))
        ),
        prices.stale_prices,
        timeliness.load_delays,
    ],
)
def test_facts_are_aggregated_before_shuffle(spark, sample, report):
    plan = get_query_plan(report(minute_facts(spark, sample)))
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)
    nodes = re.findall("Exchange|Aggregate|FileScan", plan)
    assert {parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"} == {
        "Aggregate"
    }


def test_price_changes_avoid_reshuffle_and_distribute_hot_key(spark):
    facts_df = spark.range(100_000).select(
        F.least("id", F.lit(20_000)).alias("symbol_key"),
        (timestamp_ntz_literal(NOON) + F.col("id") % 100 * F.lit(CRAWL_INTERVAL)).alias(
            "tick_time"
        ),
        (F.col("id") + 1.0).alias("price"),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        changes_df = trends.signed_changes(facts_df)
        assert re.search("Exchange|Window", get_query_plan(changes_df))[0] == "Window"
        partition_counts = row_multiset(
            changes_df.groupBy(F.spark_partition_id()).agg(F.count("change_1h"))
        )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 88 * 800 and max(sizes) < sum(sizes) / 2


def test_line_numbering_avoids_sort_when_broadcast_is_disabled(spark, lake):
    Path(lake.raw.path).mkdir(parents=True)
    for name in ("a.csv", "b.csv"):
        Path(lake.raw.path, name).write_text(",x\n,x\n,\n")
    with session_settings(spark, NO_BROADCAST_CONF):
        lines_df = lake.raw_lines().select("file_path", "line_no", "symbol")
        assert "Sort" not in get_query_plan(lines_df)
        actual = row_multiset(lines_df)
    expected_lines = [(1, "x"), (2, "x"), (3, None)]
    assert actual == {
        (name, *line): 1 for name in ("a.csv", "b.csv") for line in expected_lines
    }


def test_weighted_lookup_salts_hot_keys_without_scanning_left_side(spark):
    df = spark.range(0, 3000, numPartitions=8).select(
        F.least("id", F.lit(2000)).alias("key")
    )
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        lookup = Lookup(df.groupBy("key").agg(row_weight()), ["key"])
        assert lookup.attach(df.filter(F.raise_error("read").isNull())).columns == [
            "key"
        ]
        partition_counts = row_multiset(
            lookup.attach(df), "key", F.spark_partition_id()
        )
    assert (
        partition_counts.total() == 3000
        and len([partition_id for key, partition_id in partition_counts if key == 2000])
        > 1
    )


def test_anomaly_scoring_does_not_shuffle_level_columns_or_sort(spark, lake):
    facts_df = make_facts_df(
        spark, [make_fact(key, at(n), 1.0 + n) for key in range(3) for n in range(6)]
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        scored_df = anomalies.score_facts(facts_df, lake.path("model"))
        plan = get_query_plan(scored_df, "formatted")
        assert row_multiset(scored_df, *facts_df.columns) == row_multiset(facts_df)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("level_" in columns for columns in shuffle_inputs)
    assert "Sort" not in plan


def test_large_date_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(0, 40_000, numPartitions=8).toDF("symbol_key")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        lake.minute_facts.append(
            df.withColumn("tick_time", timestamp_ntz_literal(NOON))
        )
    assert len(list_data_files(lake.minute_facts.path)) >= 4
