"""The catalog of warehouse models, with their descriptions and data tests.

When a mart publishes a staging view row for row, the tests run on the mart. This only scans a few
columns and avoids parsing the raw store a second time.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from marketlake.functions.numbers import AMOUNT
from marketlake.models import columns, marts, staging
from marketlake.models.graph import Catalog, Model
from marketlake.operators.candles import PRICE_COLUMNS
from marketlake.quality.checks import (
    AcceptedValues,
    Check,
    Rule,
    Unique,
    grain,
    not_null,
)

STAGING_VIEWS = (
    staging.COINS,
    staging.ASSET_PLATFORMS,
    staging.COIN_MARKETS,
    staging.COIN_CANDLES,
    staging.COIN_METRICS,
    staging.GLOBAL_TOTALS,
    staging.DEFI_TOTALS,
    staging.TICKERS,
    staging.FULL_ORDER_BOOKS,
    staging.STOCK_PRICES,
    staging.SERIES_OBSERVATIONS,
    staging.FILE_OHLCV,
)

UTC_MIDNIGHT = Rule("utc_midnight", "observed_at = date_trunc('DAY', observed_at)")

_STAGING_CHECKS = {
    staging.COIN_CANDLES.name: (
        *grain(*marts.COIN_DAY_KEYS),
        *not_null("interval", *PRICE_COLUMNS),
        AcceptedValues("days", (30,)),
        AcceptedValues("interval", ("4h",)),
        Rule("high_not_below_low", "high >= low"),
    ),
}


def mart(
    name: str,
    description: str,
    input_name: str,
    column_docs: Mapping[str, str],
    *checks: Check,
    build: Callable[[DataFrame], DataFrame] | None = None,
    **options: bool,
) -> Model:
    """Define a single-input mart with column descriptions and data tests. Without ``build``, it copies its input."""
    if build is None:
        build = lambda df: df
        options = {"is_local": True, "keeps_input": True}
    return Model(
        name,
        description,
        (input_name,),
        build,
        checks,
        columns.AUDIT_COLUMNS | column_docs,
        **options,
    )


def build_staging_model(view: staging.StagingView, amount_type: str = AMOUNT) -> Model:
    """Create the model for a staging view."""
    parse_versions = partial(view.versions, amount_type=amount_type)
    return Model(
        view.name,
        f"Typed {view.source}/{view.entity} records.",
        ("raw_records",),
        lambda raw_df: view.settle(parse_versions(raw_df)),
        _STAGING_CHECKS.get(view.name, ()),
        view=view,
        versions=parse_versions,
    )


_DOWNSTREAM_MODELS = (
    mart(
        "mart_coins",
        "Each coin's latest valid symbol and name.",
        staging.COINS.name,
        columns.COINS,
        *grain("coin_id"),
        *not_null("coin_symbol", "coin_name"),
        build=marts.coins,
        is_local=True,
    ),
    mart(
        "mart_asset_platforms",
        "Each platform's latest valid name.",
        staging.ASSET_PLATFORMS.name,
        columns.ASSET_PLATFORMS,
        *grain("asset_platform_id"),
        *not_null("asset_platform_name"),
        build=marts.asset_platforms,
        is_local=True,
    ),
    mart(
        "mart_coin_market_snapshots",
        "Price, market cap, volume and supply per coin and observation time.",
        staging.COIN_MARKETS.name,
        columns.COIN_MARKETS,
        *grain("coin_id", "observed_at"),
        Rule("price_not_negative", "current_price_usd >= 0"),
    ),
    Model(
        "int_coin_daily_candles",
        "Current four-hour candles rolled up to UTC days.",
        (staging.COIN_CANDLES.name,),
        marts.daily_candles,
        is_local=True,
    ),
    mart(
        "mart_coin_ohlc_daily",
        "Open, high, low and close per coin, currency and UTC day.",
        "int_coin_daily_candles",
        columns.DAILY_CANDLES,
        *grain(*marts.COIN_DAY_KEYS),
        *not_null("days", "interval", *PRICE_COLUMNS),
        AcceptedValues("days", (30,)),
        AcceptedValues("interval", ("daily",)),
        UTC_MIDNIGHT,
        build=marts.coin_ohlc_daily,
        is_local=True,
    ),
    mart(
        "mart_coin_daily_metrics",
        "Price, market cap and volume per coin, currency and chart point.",
        staging.COIN_METRICS.name,
        columns.COIN_METRICS,
        *grain(*staging.COIN_METRICS.grain),
        *not_null("price", "market_cap", "total_volume"),
        AcceptedValues("interval", ("daily",)),
        UTC_MIDNIGHT,
    ),
    Model(
        "mart_coin_ohlcv_daily",
        "Daily candles with the volume, market cap and price at that day's midnight.",
        ("mart_coin_ohlc_daily", "mart_coin_daily_metrics"),
        marts.coin_ohlcv_daily,
        (
            *grain(*marts.COIN_DAY_KEYS),
            *not_null(*PRICE_COLUMNS, "volume", "market_cap", "price"),
            UTC_MIDNIGHT,
        ),
        columns.AUDIT_COLUMNS | columns.DAILY_OHLCV,
        is_local=True,
        key=(*marts.COIN_DAY_KEYS, "metrics_interval"),
    ),
    mart(
        "mart_global_snapshots",
        "The history of market-wide totals.",
        staging.GLOBAL_TOTALS.name,
        columns.GLOBAL_TOTALS,
        *grain(*staging.GLOBAL_TOTALS.grain),
        *not_null("active_cryptocurrencies"),
    ),
    mart(
        "mart_defi_snapshots",
        "The history of DeFi totals.",
        staging.DEFI_TOTALS.name,
        columns.DEFI_TOTALS,
        *grain(*staging.DEFI_TOTALS.grain),
    ),
    mart(
        "mart_tickers",
        "Quotes and trading figures per exchange market and observation time.",
        staging.TICKERS.name,
        columns.TICKERS,
        *grain(*staging.TICKERS.grain),
        *not_null("raw_record_id"),
    ),
    mart(
        "mart_order_book_snapshots",
        "Order books per exchange market and observation time, with spread and mid price.",
        staging.ORDER_BOOKS.name,
        columns.ORDER_BOOKS,
        *grain(*staging.ORDER_BOOKS.grain),
        *not_null("bids", "asks", "raw_record_id"),
        build=marts.order_book_snapshots,
        is_local=True,
        keeps_input=True,
    ),
    mart(
        "mart_stock_daily_prices",
        "Daily stock bars in every version that the provider has delivered.",
        staging.STOCK_PRICES.name,
        columns.STOCK_PRICES,
        *grain(*staging.STOCK_PRICES.grain),
        *not_null("raw_record_id"),
    ),
    mart(
        "mart_series_observations",
        "The latest value of each economic series and date.",
        staging.SERIES_OBSERVATIONS.name,
        columns.SERIES_OBSERVATIONS,
        *grain("series_id", "observation_date"),
    ),
    mart(
        "mart_file_ohlcv",
        "OHLCV history from imported files, the latest export winning.",
        staging.FILE_OHLCV.name,
        columns.FILE_OHLCV,
        *grain("asset_slug", "observed_at"),
    ),
    mart(
        "mart_internal_assets",
        "Curated asset identities.",
        "internal_assets",
        columns.INTERNAL_ASSETS,
        Unique(("internal_asset_id",), ignore_nulls=True),
        *not_null("internal_asset_id", "asset_name", "asset_symbol", "asset_type"),
        AcceptedValues("asset_type", ("crypto", "stock", "currency")),
    ),
    mart(
        "mart_internal_asset_platforms",
        "Curated platform identities.",
        "internal_asset_platforms",
        columns.INTERNAL_PLATFORMS,
        Unique(("internal_asset_platform_id",), ignore_nulls=True),
        *not_null("internal_asset_platform_id", "asset_platform_name"),
    ),
    mart(
        "mart_asset_mappings",
        "Curated links from internal assets to provider ids.",
        "asset_mappings",
        columns.ASSET_MAPPINGS,
        Unique(("provider_source", "provider_asset_id")),
        *not_null("internal_asset_id", "provider_source", "provider_asset_id"),
    ),
)


def build_catalog(amount_type: str = AMOUNT) -> Catalog:
    """Build the catalog of all models, with prices and volumes parsed as ``amount_type``.

    The default type is exact to 18 decimal places for values below 10^20. ``DOUBLE`` does not have these limits.
    """
    return Catalog(
        [
            *(build_staging_model(view, amount_type) for view in STAGING_VIEWS),
            *_DOWNSTREAM_MODELS,
        ]
    )


CATALOG = build_catalog()
