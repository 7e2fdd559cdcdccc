"""Reports materialized as lake tables."""

from __future__ import annotations

from quotelake.analytics.market import price_board
from quotelake.analytics.sketches import build_daily_coin_sketches
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Days, on_days


def write_price_board(lake: Lake) -> None:
    """Overwrite the daily price board table used by dashboards."""
    board = price_board(
        lake.minute_facts.read(), lake.symbols.read(), lake.dates.read()
    )
    lake.price_board.rewrite(board)


def write_coin_sketches(lake: Lake, days: Days = None) -> None:
    """Rebuild the stored coin sketches for `days` (default: all), preserving those of other days."""
    unchanged_sketches = lake.coin_sketches.read(~on_days(days))
    new_sketches = build_daily_coin_sketches(lake.minute_facts.read(days=days))
    lake.coin_sketches.rewrite(unchanged_sketches.unionByName(new_sketches))
