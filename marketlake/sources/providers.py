"""Feed definitions for the two web providers: a crypto aggregator and a stock-price service."""

from collections.abc import Iterable, Sequence

from marketlake.errors import ConfigurationError
from marketlake.sources.feeds import Feed, KeyedFeed, ListFeed, ObjectFeed, PagedFeed
from marketlake.sources.series import CandleFeed, ChartFeed

AGGREGATOR_FEEDS = (
    ListFeed("aggregator", "coins_list", id_fields=("id",)),
    ListFeed("aggregator", "asset_platforms_list", id_fields=("id",)),
    ObjectFeed("aggregator", "global", path=("data",)),
    ObjectFeed("aggregator", "global_defi", path=("data",)),
    PagedFeed(
        "aggregator", "coins_markets", id_fields=("id",), time_field="last_updated"
    ),
    CandleFeed("aggregator", "coins_ohlc", interval="4h"),
    ChartFeed("aggregator", "coins_market_chart", interval="daily"),
)

EQUITY_FEEDS = (
    KeyedFeed(
        "equities",
        "time_series_daily",
        path=("Time Series (Daily)",),
        key_field="trading_date",
        parameters=("symbol",),
        id_fields=("symbol", "trading_date"),
        hash_id=True,
        error_keys=("Error Message", "Information", "Note"),
    ),
)

WEB_FEEDS = AGGREGATOR_FEEDS + EQUITY_FEEDS


def select_feeds(feeds: Sequence[Feed], entities: Iterable[str] | None) -> list[Feed]:
    """Return the feeds for ``entities``, or all feeds if none are given. Raise on unknown entities."""
    feeds_by_entity = {feed.entity: feed for feed in feeds}
    requested = list(dict.fromkeys(entities or feeds_by_entity))
    if unknown := [entity for entity in requested if entity not in feeds_by_entity]:
        raise ConfigurationError(
            f"unknown entities {unknown}; choose from {list(feeds_by_entity)}"
        )
    return [feeds_by_entity[entity] for entity in requested]
