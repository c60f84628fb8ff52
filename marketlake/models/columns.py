"""Consumer-facing descriptions of the mart columns."""

# Columns that contain JSON or nested arrays, regardless of their storage type.
JSON_COLUMNS = ("raw_payload", "bids", "asks")

AUDIT_COLUMNS = {
    "extracted_at": "When the record was fetched.",
    "last_seen_at": "When the current version was fetched.",
    "loaded_at": "When the record reached the raw store.",
    "raw_record_id": "The id of the raw record behind this row.",
    "source_record_id": "The provider's key of that record.",
    "batch_id": "The write that landed that record.",
    "raw_payload": "That record's JSON payload.",
}


def _describe_price_columns(period: str, suffix: str = "") -> dict[str, str]:
    price_labels = {
        "open": "first",
        "high": "highest",
        "low": "lowest",
        "close": "last",
    }
    return {
        name + suffix: f"The {label} traded price of {period}."
        for name, label in price_labels.items()
    }


COINS = {
    "coin_id": "The aggregator's id of the coin.",
    "coin_symbol": "The coin's ticker symbol as the aggregator spells it; not unique.",
    "coin_symbol_upper": "The ticker symbol in upper case, for matching with exchanges.",
    "coin_name": "The name that the coin is shown under.",
}
ASSET_PLATFORMS = {
    "asset_platform_id": "The aggregator's id of the chain that tokens are issued on.",
    "asset_platform_name": "The name that the chain is shown under.",
}
COIN_MARKETS = COINS | {
    "observed_at": "When the aggregator last updated these figures.",
    "current_price_usd": "What one coin cost, in dollars.",
    "market_cap_usd": "The dollar value of all coins in circulation.",
    "market_cap_rank": "The aggregator's own ranking by market cap; 1 is the largest.",
    "total_volume_usd": "The dollar value traded in the last 24 hours.",
    "price_change_percentage_24h": "How far the price moved in the last 24 hours, in percent.",
    "circulating_supply": "How many coins are in public hands.",
    "total_supply": "How many coins exist, locked ones included.",
}
_COIN_SERIES = {
    "coin_id": COINS["coin_id"],
    "vs_currency": "The currency that prices are quoted in.",
    "interval": "The width of the candle, or the spacing of the chart's points.",
    "days": "How many days of history the request asked for.",
    "timestamp_ms": "The observation time in milliseconds since 1970.",
}
DAILY_CANDLES = (
    _COIN_SERIES
    | _describe_price_columns("the UTC day")
    | {"observed_at": "The UTC midnight that starts the day."}
)
COIN_METRICS = _COIN_SERIES | {
    "observed_at": "The instant of the chart point; midnight UTC for a daily one.",
    "price": "What one coin cost at that instant.",
    "market_cap": "The value of all coins in circulation at that instant.",
    "total_volume": "The value traded in the 24 hours up to that instant.",
}
DAILY_OHLCV = DAILY_CANDLES | {
    "metrics_interval": "The spacing of the chart that volume, market cap and price come from.",
    "volume": "The value traded in the 24 hours up to the day's midnight.",
    "market_cap": "The value of all coins in circulation at the day's midnight.",
    "price": "What one coin cost at the day's midnight, by the chart.",
}
GLOBAL_TOTALS = {
    "active_cryptocurrencies": "How many coins the aggregator was tracking.",
    "markets": "How many trading venues it was tracking.",
    "total_market_cap_usd": "The dollar value of all tracked coins together.",
}
DEFI_TOTALS = {
    "defi_market_cap": "The value of all decentralised-finance tokens together.",
    "eth_market_cap": "The value of all ether in circulation.",
    "defi_to_eth_ratio": "The first of those values against the second, as the aggregator reports it.",
}
_POLL_COLUMNS = {
    "exchange_id": "The exchange that was polled.",
    "symbol": "The exchange's name of the market.",
    "base_asset": "The asset that is bought and sold.",
    "quote_asset": "The asset that prices are given in.",
    "observed_at": "The exchange's own time of the answer, else when it was fetched.",
    "timestamp_ms": "The exchange's own time in milliseconds since 1970, if it gave one.",
    "provider_datetime": "The exchange's own time as it wrote it out, if it did.",
}
TICKERS = {
    **_POLL_COLUMNS,
    **_describe_price_columns("the last 24 hours", "_price"),
    "bid": "The highest price that a buyer offered.",
    "ask": "The lowest price that a seller asked.",
    "last_price": "The price of the latest trade.",
    "base_volume": "The quantity of the base asset traded in the last 24 hours.",
    "quote_volume": "The same trades, counted in the quote asset.",
    "vwap": "The mean price of those trades, weighted by quantity.",
    "percentage": "How far the price moved in the last 24 hours, in percent.",
}
ORDER_BOOKS = _POLL_COLUMNS | {
    "order_book_limit": "How many levels per side were asked for.",
    "nonce": "The exchange's sequence mark of the book.",
    "best_bid": "The price of the first level on the buy side.",
    "best_ask": "The price of the first level on the sell side.",
    "spread": "Best ask minus best bid; negative for a crossed book.",
    "mid_price": "The mean of best bid and best ask.",
    "bid_levels": "How many levels the buy side has.",
    "ask_levels": "How many levels the sell side has.",
    "bids": "The buy side's prices and amounts, in the exchange's order.",
    "asks": "The sell side's prices and amounts, in the exchange's order.",
}
STOCK_PRICES = _describe_price_columns("the trading day", "_price") | {
    "symbol": "The provider's ticker symbol of the stock.",
    "trading_date": "The day of the trading session.",
    "volume": "How many shares changed hands that day.",
}
SERIES_OBSERVATIONS = {
    "series_id": "The header of the value column in the imported file.",
    "date_text": "The date cell exactly as the file has it.",
    "observation_date": "The day that the figure refers to.",
    "value": "The published figure; null where the file marks it as missing.",
}
FILE_OHLCV = _describe_price_columns("the bar") | {
    "asset_slug": "The asset that the imported file is named after.",
    "timestamp_text": "The time cell exactly as the file has it.",
    "source_asset_id": "The file's own id of the asset, from its name column.",
    "observed_at": "The instant that the bar is stamped with.",
    "time_open": "When the bar's period began.",
    "time_close": "When the bar's period ended.",
    "time_high": "When the highest price was reached.",
    "time_low": "When the lowest price was reached.",
    "volume": "The value traded during the bar.",
    "market_cap": "The value of all coins in circulation at the bar's end.",
    "circulating_supply": "How many coins were in public hands.",
}
INTERNAL_ASSETS = {
    "internal_asset_id": "The curated id that ties providers together.",
    "asset_name": "The name that the asset is shown under.",
    "asset_symbol": "The asset's customary ticker symbol.",
    "asset_type": "Whether it is a crypto asset, a stock or a currency.",
}
INTERNAL_PLATFORMS = {
    "internal_asset_platform_id": "The curated id of the chain, which is not the aggregator's.",
    "asset_platform_name": ASSET_PLATFORMS["asset_platform_name"],
}
ASSET_MAPPINGS = {
    "internal_asset_id": INTERNAL_ASSETS["internal_asset_id"],
    "provider_source": "The provider that the link leads to.",
    "provider_asset_id": "What that provider calls the asset: a coin id, a symbol or a file's slug.",
}
