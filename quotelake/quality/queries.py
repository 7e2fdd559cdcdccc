"""Entry points that run the data quality audits against the snapshot in `folder`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotelake.config import Settings
from quotelake.functions.clock import CRAWL_INTERVAL
from quotelake.operators.similarity import find_similar_names
from quotelake.quality import identities, landing, prices, raw, star, timeliness
from quotelake.sources.snapshot import minute_facts, open_snapshot


def audit_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stored page is missing, blocked, empty, partially loaded or a duplicate.

    Consecutive pages with no table or with rejected rows are an early sign of a layout change.
    """
    layout = Settings.from_environment().layout()
    return landing.check_page_health(open_snapshot(spark, folder).pages.read(), layout)


def profile_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report which raw files contain duplicate lines, duplicate other files or are misnamed.

    Review this report before a replay, because a replay counts every duplicate.
    """
    return raw.profile_files(open_snapshot(spark, folder).raw_lines.read())


def audit_bronze_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find bronze lines with the wrong number of fields or an unparseable timestamp or number.

    The silver load silently accepts these lines and writes nulls for the values it cannot read.
    """
    return landing.damaged_lines(open_snapshot(spark, folder).bronze_lines.read())


def find_newest_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest upload under each bronze prefix, to help identify stale feeds."""
    return landing.get_latest_objects(open_snapshot(spark, folder).bronze_lines.read())


def profile_tick_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each measure's nulls, zeros, cardinality and range per load day to spot data loss."""
    return landing.profile_measures(open_snapshot(spark, folder).silver.read())


def find_symbol_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that mix facts from multiple coins because of a shared name or a hash collision."""
    snapshot = open_snapshot(spark, folder)
    return star.detect_key_collisions(
        snapshot.symbols.read(), snapshot.minute_facts.read()
    )


def find_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbol and date keys with no dimension row, whose facts an inner join would drop."""
    snapshot = open_snapshot(spark, folder)
    return star.detect_orphan_keys(
        snapshot.minute_facts.read(), snapshot.symbols.read(), snapshot.dates.read()
    )


def reconcile_silver_with_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each silver batch's retried, dropped and loadable row counts with its gold count."""
    snapshot = open_snapshot(spark, folder)
    return star.compare_silver_to_gold(
        snapshot.silver.read(), snapshot.dates.read(), snapshot.minute_facts.read()
    )


def reconcile_gold_with_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Check per day that the warehouse contains each gold fact exactly once and no extra facts."""
    snapshot = open_snapshot(spark, folder)
    return star.compare_gold_to_warehouse(
        snapshot.minute_facts.read(), snapshot.warehouse_facts.read()
    )


def diagnose_warehouse_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Report why the warehouse differs from gold for each crawl.

    Distinguishes missing or partial crawls, which republishing fixes, from duplicate loads and
    precision loss, which it does not.
    """
    snapshot = open_snapshot(spark, folder)
    return star.compare_warehouse_crawls(
        snapshot.minute_facts.read(), snapshot.warehouse_facts.read()
    )


def find_crawl_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find crawler outages: runs of consecutive five-minute slots with no facts in gold."""
    return timeliness.detect_crawl_gaps(minute_facts(spark, folder))


def measure_load_latency(
    spark: SparkSession, folder: str, deadline: timedelta = CRAWL_INTERVAL
) -> DataFrame:
    """Compute exact daily load latency percentiles to check that loads keep up with the crawler."""
    return timeliness.load_delays(minute_facts(spark, folder), deadline)


def find_price_outliers(
    spark: SparkSession, folder: str, factor: float = 4.0
) -> DataFrame:
    """Find prices more than `factor` times off a coin's daily median, which skew its averages."""
    return prices.detect_price_outliers(minute_facts(spark, folder), factor)


def find_slipped_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts whose price, market cap and supply are inconsistent by a power of ten.

    A measure is flagged and corrected only if the coin's other facts identify it as the wrong one.
    """
    return prices.detect_decimal_shifts(minute_facts(spark, folder))


def find_stale_prices(
    spark: SparkSession,
    folder: str,
    min_quotes: int = 6,
    min_duration: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find long runs of crawls in which a coin's price did not change, e.g. from a stalled feed."""
    return prices.stale_prices(minute_facts(spark, folder), min_quotes, min_duration)


def detect_coin_renames(
    spark: SparkSession, folder: str, max_price_change: float = 0.25
) -> DataFrame:
    """Find keys whose history continues under a new key because the coin was renamed.

    Matching is based on the facts, so it also finds coins whose symbol changed with the name.
    """
    snapshot = open_snapshot(spark, folder)
    return identities.detect_renames(
        snapshot.minute_facts.read(), snapshot.symbols.read(), max_price_change
    )


def find_lookalike_coin_names(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Find all name pairs with high trigram similarity, such as imitations or spelling variants."""
    snapshot = open_snapshot(spark, folder)
    gold_names, silver_names = (
        t.read().select("coin_name") for t in (snapshot.symbols, snapshot.silver)
    )
    return find_similar_names(
        gold_names.unionByName(silver_names).toDF("name"), threshold
    )
