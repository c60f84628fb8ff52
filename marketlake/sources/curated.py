"""Manually curated reference data: assets, their mappings to provider ids, and the markets to poll."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import array_of, first_matching_label, comma_join, literal
from marketlake.functions.text import extract_group, is_empty, strip
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all
from marketlake.operators.latest import latest_by
from marketlake.sources.dataset import SCHEMAS

CURATED_LISTS = (
    "internal_assets",
    "internal_asset_platforms",
    "asset_mappings",
    "market_universe",
)
MARKET_KEY = ("exchange_id", "symbol")
MARKET_FIELDS = (
    *MARKET_KEY,
    "base_asset",
    "quote_asset",
    "order_book_limit",
    "is_active",
)
PROVIDER_ASSET_KEY = ("provider_source", "provider_asset_id")

# Days of history to request from the aggregator, per entity.
HISTORY_DAYS = {"coins_ohlc": 30, "coins_market_chart": 90}


def read_curated_list(
    spark: SparkSession, name: str, path: str, delimiter: str = ","
) -> DataFrame:
    """Read one of ``CURATED_LISTS`` from a delimited file with a header. All columns are read as strings."""
    if name not in CURATED_LISTS:
        raise ConfigurationError(f"unknown list {name!r}; choose from {CURATED_LISTS}")
    df = spark.read.csv(
        str(path), sep=delimiter, header=True, multiLine=True, escape='"'
    )
    columns = StructType.fromDDL(SCHEMAS[name]).names
    _require_columns(df, columns, name)
    return df.selectExpr(*columns)


def links(mappings_df: DataFrame) -> DataFrame:
    """Return distinct mappings from internal assets to trimmed provider ids, dropping incomplete rows."""
    columns = ("internal_asset_id", *PROVIDER_ASSET_KEY)
    trimmed_df = mappings_df.selectExpr(
        *columns[:2], f"{strip('provider_asset_id')} AS provider_asset_id"
    )
    return trimmed_df.filter(
        " AND ".join(f"{name} <> ''" for name in columns)
    ).distinct()


def compute_provider_coverage(
    assets_df: DataFrame, mappings_df: DataFrame
) -> DataFrame:
    """Add the number of provider mappings and of distinct providers to each asset row."""
    coverage_df = aggregate(
        links(mappings_df),
        ["internal_asset_id"],
        link_count="count(*)",
        provider_count="count(DISTINCT provider_source)",
    )
    joined_df = join_summary(assets_df, coverage_df, ["internal_asset_id"], "left")
    return joined_df.fillna({"link_count": 0, "provider_count": 0})


def get_provider_targets(mappings_df: DataFrame, provider: str) -> DataFrame:
    """Return the distinct asset ids to request from a provider, in a ``target`` column."""
    provider_df = mappings_df.filter(f"provider_source = {literal(provider)}")
    return (
        provider_df.selectExpr(f"{strip('provider_asset_id')} AS target")
        .filter("target <> ''")
        .distinct()
    )


def validate_markets(universe_df: DataFrame) -> DataFrame:
    """Trim and cast the market list, and add each row's validation status as ``verdict``.

    Raises ``ConfigurationError`` if no market is active, since polling nothing is never intended.
    """
    _require_columns(universe_df, MARKET_FIELDS, "market_universe")
    limit_expr = f"try_cast({extract_group('order_book_limit', '([0-9]+)')} AS INT)"
    status_expr = first_matching_label(
        {
            "missing_field": " OR ".join(map(is_empty, MARKET_FIELDS)),
            "bad_limit": f"coalesce({limit_expr}, 0) = 0",
            "active": "is_active RLIKE '(?i)^true$'",
            "inactive": "is_active RLIKE '(?i)^false$'",
        },
        otherwise="bad_flag",
    )
    validated_df = (
        universe_df.selectExpr(*(f"{strip(name)} AS {name}" for name in MARKET_FIELDS))
        .selectExpr("*", f"{status_expr} AS verdict")
        .selectExpr(
            *MARKET_KEY,
            "base_asset",
            "quote_asset",
            f"IF(verdict IN ('active', 'inactive'), {limit_expr}, NULL) AS order_book_limit",
            "verdict",
        )
    )
    if validated_df.filter("verdict = 'active'").isEmpty():
        raise ConfigurationError("the market list has no active market")
    return validated_df


def get_active_markets(universe_df: DataFrame) -> DataFrame:
    """Return active markets, deduplicated by keeping the row with the largest ``order_book_limit``."""
    active_df = (
        validate_markets(universe_df).filter("verdict = 'active'").drop("verdict")
    )
    return latest_by(
        active_df, MARKET_KEY, ["order_book_limit", "base_asset", "quote_asset"]
    )


def expand_parameter_grid(requests_df: DataFrame, **param_grid: Sequence) -> DataFrame:
    """Expand each request into one row per combination of the given parameter values."""
    for name, values in param_grid.items():
        if isinstance(values, str) or not values:
            raise ConfigurationError(
                f"parameter {name} needs a list of at least one value"
            )
        requests_df = requests_df.selectExpr(
            "*", f"explode({array_of(dict.fromkeys(values))}) AS {name}"
        )
    return requests_df


def plan_requests(
    mappings_df: DataFrame,
    universe_df: DataFrame,
    currencies: Sequence[str] = ("usd",),
    history_days: Mapping[str, int] = HISTORY_DAYS,
) -> DataFrame:
    """Build all requests for one capture cycle. ``size`` is the days of history or the order book depth."""
    days_map_args = comma_join(
        f"{literal(entity)}, {days}" for entity, days in history_days.items()
    )
    aggregator_df = expand_parameter_grid(
        get_provider_targets(mappings_df, "aggregator"),
        entity=list(history_days),
        vs_currency=currencies,
    ).selectExpr("*", "'aggregator' AS source", f"map({days_map_args})[entity] AS size")
    equities_df = get_provider_targets(mappings_df, "equities").selectExpr(
        "*", "'equities' AS source", "'time_series_daily' AS entity"
    )
    exchange_df = expand_parameter_grid(
        get_active_markets(universe_df), entity=["ticker", "order_book"]
    ).selectExpr(
        "'exchange' AS source",
        "entity",
        "exchange_id",
        "symbol AS target",
        "IF(entity = 'order_book', order_book_limit, NULL) AS size",
    )
    requests_df = union_all([aggregator_df, equities_df, exchange_df])
    return requests_df.selectExpr(
        "source", "entity", "exchange_id", "target", "vs_currency", "size"
    )


def _require_columns(df: DataFrame, columns: Iterable[str], name: str) -> None:
    if missing_columns := [column for column in columns if column not in df.columns]:
        raise ConfigurationError(f"{name} lacks the columns {missing_columns}")
