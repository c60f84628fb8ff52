"""Jobs for planning provider requests and validating and ingesting the responses."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.json import get_path, kind, parse
from marketlake.landing.runs import COUNT_COLUMNS
from marketlake.models import staging
from marketlake.models.catalog import build_catalog
from marketlake.models.marts import COIN_DAY_KEYS
from marketlake.models.staging import with_fields
from marketlake.operators.candles import PRICE_COLUMNS
from marketlake.operators.joins import union_all
from marketlake.plans.ingest import ENTITY_RUN_KEYS, ingest_exchange, ingest_web
from marketlake.plans.refresh import refresh_declared_feed, refresh_web
from marketlake.queries.workspace import create_lake, table
from marketlake.sources.curated import MARKET_KEY, validate_markets, plan_requests
from marketlake.sources.dataset import Dataset
from marketlake.sources.exchange import exchange_feeds, summarize_polls
from marketlake.sources.feeds import triage
from marketlake.sources.providers import WEB_FEEDS

_COIN_REQUEST_COLUMNS = (
    "source_record_id",
    "coin_id",
    "vs_currency",
    "days",
    "`interval`",
)
_POLL_COLUMNS = ("response_id", "source_record_id", *MARKET_KEY, "observed_at")

# A source defined entirely by configuration: a venue that returns one quote per response.
VENUE_QUOTES_DECLARATION = {
    "source": "venue",
    "entity": "quote",
    "shape": "object",
    "parameters": ["exchange_id", "symbol"],
    "id_fields": ["exchange_id", "symbol", "timestamp"],
}


def check_market_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and parsed order book depth for each row of the curated market list."""
    markets_df = validate_markets(table(spark, data_dir, "market_universe"))
    return markets_df.selectExpr(*MARKET_KEY, "order_book_limit", "verdict")


def plan_capture_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider requests required for the curated asset mappings and active markets."""
    dataset = Dataset(spark, data_dir)
    return plan_requests(dataset["asset_mappings"], dataset["market_universe"])


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each web response as valid, a transport failure, a provider error or malformed."""
    return triage(table(spark, data_dir, "api_responses"), WEB_FEEDS)


def isolate_entity_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each exchange entity run. An invalid poll fails only its own entity run."""
    dataset = Dataset(spark, data_dir)
    feeds = exchange_feeds(dataset["market_universe"])
    return summarize_polls(
        union_all(feed.inspect(dataset["exchange_responses"]) for feed in feeds)
    )


def list_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web and exchange responses that would fail their entity run, with the failure reason."""
    dataset = Dataset(spark, data_dir)
    web_dfs = [feed.inspect(dataset["api_responses"]) for feed in WEB_FEEDS]
    exchange_dfs = [
        feed.inspect(dataset["exchange_responses"])
        for feed in exchange_feeds(dataset["market_universe"])
    ]
    return union_all(web_dfs + exchange_dfs).filter("fault IS NOT NULL")


def ingest_coin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the coin and platform lists and return one row per ingested record."""
    ingested_df = _ingest_web_responses(
        spark, data_dir, "coins_list", "asset_platforms_list"
    )
    name_expr = (
        f"IF({kind(get_path(parse('payload'), 'name'))} = 'string', doc.name, NULL)"
    )
    return with_fields(ingested_df, staging.COINS.fields).selectExpr(
        "response_id",
        "position",
        "entity",
        "source_record_id",
        f"{name_expr} AS name",
        "extracted_at",
        "is_valid",
    )


def ingest_global_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest market-wide and DeFi totals, skipping unchanged ones, and return one row per ingested record."""
    ingested_df = _ingest_web_responses(spark, data_dir, "global", "global_defi")
    return with_fields(
        ingested_df, staging.GLOBAL_TOTALS.fields + staging.DEFI_TOTALS.fields
    ).selectExpr(
        "response_id",
        "entity",
        "source_record_id",
        "extracted_at",
        "is_valid",
        "IF(entity = 'global', total_market_cap_usd, defi_market_cap) AS market_cap",
    )


def ingest_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest coin snapshots from the pages read by each run and return one row per ingested record."""
    ingested_df = _ingest_web_responses(spark, data_dir, "coins_markets")
    return with_fields(ingested_df, staging.COIN_MARKETS.fields).selectExpr(
        "response_id",
        "position",
        "run_id",
        "page",
        "source_record_id",
        "observed_at",
        "current_price_usd AS current_price",
        "is_valid",
    )


def ingest_coin_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new and updated candles from overlapping extracts and return one row per ingested record."""
    ingested_df = _ingest_web_responses(spark, data_dir, "coins_ohlc")
    return with_fields(ingested_df, staging.COIN_CANDLES.fields, "DOUBLE").selectExpr(
        "response_id",
        "position",
        *_COIN_REQUEST_COLUMNS,
        "timestamp_ms",
        *PRICE_COLUMNS,
        "observed_at",
        "extracted_at",
    )


def ingest_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price, market cap and volume, aligned by timestamp, and return one row per ingested record."""
    ingested_df = _ingest_web_responses(spark, data_dir, "coins_market_chart")
    return with_fields(ingested_df, staging.COIN_METRICS.fields, "DOUBLE").selectExpr(
        "response_id",
        "timestamp_ms",
        *_COIN_REQUEST_COLUMNS,
        "price",
        "market_cap",
        "total_volume",
        "observed_at",
        "extracted_at",
    )


def ingest_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new and updated daily stock bars and return one row per ingested record."""
    ingested_df = _ingest_web_responses(spark, data_dir, "time_series_daily")
    return with_fields(ingested_df, staging.STOCK_PRICES.fields).selectExpr(
        "response_id",
        "doc.trading_date",
        "symbol",
        "source_record_id",
        "close_price",
        "volume",
        "extracted_at",
    )


def ingest_exchange_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tickers for active markets and return one row per ingested record."""
    ingested_df = with_fields(
        _ingest_exchange_polls(spark, data_dir, "ticker"), staging.TICKERS.fields
    )
    return ingested_df.selectExpr(
        *_POLL_COLUMNS, "bid", "ask", "last_price", "base_volume", "is_valid"
    )


def ingest_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaned order books for active markets and return one row per ingested record."""
    payload_schema = (
        "exchange_id STRING, symbol STRING, best_bid DOUBLE, best_ask DOUBLE, "
        "bids ARRAY<ARRAY<DOUBLE>>, asks ARRAY<ARRAY<DOUBLE>>"
    )
    ingested_df = _ingest_exchange_polls(spark, data_dir, "order_book")
    return ingested_df.selectExpr(
        "*", f"inline(array(from_json(payload, '{payload_schema}')))"
    ).selectExpr(
        *_POLL_COLUMNS,
        "size(bids) AS bid_levels",
        "size(asks) AS ask_levels",
        "best_bid",
        "best_ask",
        "is_valid",
    )


def ingest_entity_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all web responses and return the logged counts per entity run, including failed and empty runs."""
    ingestion = ingest_web(create_lake(spark), table(spark, data_dir, "api_responses"))
    return ingestion.entity_runs.selectExpr(*ENTITY_RUN_KEYS, *COUNT_COLUMNS)


def refresh_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest candle and chart responses into the raw store, build and test the marts, and return daily OHLCV."""
    lake = create_lake(spark, catalog=build_catalog("DOUBLE"))
    refresh_web(
        lake,
        table(spark, data_dir, "api_responses"),
        ["coins_ohlc", "coins_market_chart"],
    )
    daily_df = lake.read_mart("mart_coin_ohlcv_daily")
    return daily_df.selectExpr(
        *COIN_DAY_KEYS, *PRICE_COLUMNS, "volume", "market_cap", "price"
    )


def onboard_web_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, stage and publish all ticker responses as a declared venue's quotes; return the ingested records."""
    tickers_df = table(spark, data_dir, "exchange_responses").filter(
        "entity = 'ticker'"
    )
    ingested_df = refresh_declared_feed(
        create_lake(spark), tickers_df, VENUE_QUOTES_DECLARATION
    ).ingestion.landed()
    return ingested_df.selectExpr(
        "id AS raw_record_id",
        "response_id",
        "source",
        "entity",
        "source_record_id",
        "extracted_at",
        "is_valid",
    )


def _ingest_web_responses(
    spark: SparkSession, data_dir: str, *entities: str
) -> DataFrame:
    responses_df = table(spark, data_dir, "api_responses")
    return ingest_web(create_lake(spark), responses_df, entities).landed()


def _ingest_exchange_polls(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    polls_df = dataset["exchange_responses"]
    markets_df = dataset["market_universe"]
    return ingest_exchange(create_lake(spark), polls_df, markets_df, [entity]).landed()
