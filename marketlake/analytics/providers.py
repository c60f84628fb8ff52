"""Cross-provider comparisons based on the curated asset mappings."""

from pyspark.sql import DataFrame

from marketlake.functions.numbers import relative_change, with_narrowed_precision
from marketlake.functions.sql import first_matching_label, literal
from marketlake.models import staging
from marketlake.models.staging import RECENCY_ORDER
from marketlake.operators.graph import connected_components
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all
from marketlake.operators.latest import earliest_by, latest_by
from marketlake.sources.curated import PROVIDER_ASSET_KEY, links

# The column that holds the provider's asset ID in each staging view.
ASSET_COLUMNS = {
    staging.COINS: "coin_id",
    staging.COIN_MARKETS: "coin_id",
    staging.COIN_CANDLES: "coin_id",
    staging.COIN_METRICS: "coin_id",
    staging.STOCK_PRICES: "symbol",
    staging.FILE_OHLCV: "asset_slug",
}


def get_aggregator_closes(daily_prices: DataFrame) -> DataFrame:
    """Return the USD closes from ``mart_coin_ohlc_daily``."""
    return _select_closes(
        daily_prices.filter("vs_currency = 'usd'"),
        "aggregator",
        "coin_id",
        "observed_at",
        "close",
    )


def get_stock_closes(versions: DataFrame) -> DataFrame:
    """Return the latest version of each close from ``mart_stock_daily_prices``."""
    latest = staging.STOCK_PRICES.newest(versions)
    return _select_closes(latest, "equities", "symbol", "trading_date", "close_price")


def get_file_closes(ohlcv: DataFrame) -> DataFrame:
    """Return each asset's last close per UTC day from ``mart_file_ohlcv``."""
    latest = latest_by(
        ohlcv,
        ["asset_slug", "CAST(observed_at AS DATE)"],
        ["observed_at", *RECENCY_ORDER],
    )
    return _select_closes(latest, "csv_import", "asset_slug", "observed_at", "close")


def _select_closes(
    df: DataFrame, provider: str, asset_col: str, date_col: str, close_col: str
) -> DataFrame:
    return df.selectExpr(
        f"{literal(provider)} AS provider_source",
        f"{asset_col} AS provider_asset_id",
        f"CAST({date_col} AS DATE) AS price_date",
        f"{close_col} AS close",
    ).dropna()


def map_to_internal_assets(
    closes: DataFrame, mappings: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return one row per close and mapped internal asset, with the asset's type."""
    asset_types = aggregate(assets, ["internal_asset_id"], asset_type="min(asset_type)")
    typed_links = join_summary(
        links(mappings), asset_types, ["internal_asset_id"], "left"
    )
    return closes.join(typed_links, list(PROVIDER_ASSET_KEY)).selectExpr(
        "internal_asset_id", *PROVIDER_ASSET_KEY, "price_date", "asset_type", "close"
    )


def build_price_panel(closes: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one positive close per internal asset and calendar day, forward-filling gaps.

    If a day has several closes, the one with the lowest provider and provider ID is kept. An asset's
    window partition is bounded by the number of days.
    """
    mapped_closes = closes.filter("close > 0").join(
        links(mappings), list(PROVIDER_ASSET_KEY)
    )
    deduplicated = earliest_by(
        mapped_closes, ["internal_asset_id", "price_date"], PROVIDER_ASSET_KEY
    )
    end_date_expr = "coalesce(lead(price_date) OVER (PARTITION BY internal_asset_id ORDER BY price_date) - 1, price_date)"
    panel = deduplicated.selectExpr("*", f"{end_date_expr} AS until").selectExpr(
        "*", "explode(sequence(price_date, until)) AS day"
    )
    return panel.selectExpr(
        "internal_asset_id",
        "day",
        "close",
        *PROVIDER_ASSET_KEY,
        "price_date",
        "datediff(day, price_date) AS age_days",
    )


def compare_closes(
    aggregator_closes: DataFrame,
    file_closes: DataFrame,
    mappings: DataFrame,
    tolerance_percent: int = 5,
) -> DataFrame:
    """Reconcile aggregator and file closes for each internal asset and day present in either source."""

    def close_expr(provider: str) -> str:
        return f"min_by(close, provider_asset_id) FILTER (WHERE provider_source = '{provider}')"

    daily_closes = aggregate(
        union_all([aggregator_closes, file_closes]).join(
            links(mappings), list(PROVIDER_ASSET_KEY)
        ),
        ["internal_asset_id", "price_date"],
        aggregator_close=close_expr("aggregator"),
        file_close=close_expr("csv_import"),
    )
    exceeds_tolerance = (
        f"abs({{file}} - {{own}}) * 100 > abs({{own}}) * {tolerance_percent}"
    )
    status_conditions = {
        "aggregator_only": "file_close IS NULL",
        "file_only": "aggregator_close IS NULL",
        "mismatch": with_narrowed_precision(
            exceeds_tolerance, 5, file="file_close", own="aggregator_close"
        ),
    }
    return daily_closes.selectExpr(
        "*",
        f"{relative_change('file_close', 'aggregator_close')} AS relative_gap",
        f"{first_matching_label(status_conditions, 'match')} AS status",
    )


def find_unmapped_assets(raw: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the provider assets that have valid records but no mapping to an internal asset."""
    asset_records = union_all(
        view.versions(raw).selectExpr(
            f"{literal(view.source)} AS provider_source",
            f"{asset_col} AS provider_asset_id",
            "raw_record_id",
            "extracted_at",
        )
        for view, asset_col in ASSET_COLUMNS.items()
    ).filter("provider_asset_id IS NOT NULL")
    # Most records belong to mapped assets, so anti-join first to shrink the input to the distinct count.
    mapped_keys = links(mappings).selectExpr(*PROVIDER_ASSET_KEY).distinct()
    return aggregate(
        join_summary(asset_records, mapped_keys, PROVIDER_ASSET_KEY, "anti"),
        PROVIDER_ASSET_KEY,
        record_count="count(DISTINCT raw_record_id)",
        last_extracted_at="max(extracted_at)",
    )


def group_linked_assets(mappings: DataFrame) -> DataFrame:
    """Group mapped internal assets into connected components based on shared provider IDs.

    Each asset gets an edge only to the lowest asset ID sharing its provider ID (the anchor). This
    yields the same components as connecting all pairs.
    """
    asset_links = links(mappings)
    anchors = aggregate(
        asset_links, PROVIDER_ASSET_KEY, anchor="min(internal_asset_id)"
    )
    edges = join_summary(asset_links, anchors, PROVIDER_ASSET_KEY).selectExpr(
        "internal_asset_id AS a", "anchor AS b"
    )
    # Count each provider ID only at its anchor, so it is counted exactly once per group.
    members = (
        aggregate(edges, ["a AS node"], anchored="count_if(a = b)")
        .join(connected_components(edges), "node", "left")
        .selectExpr("node", "anchored", "coalesce(component, node) AS group_id")
    )
    group_stats = aggregate(
        members, ["group_id"], group_size="count(*)", provider_id_count="sum(anchored)"
    )
    return join_summary(members, group_stats, ["group_id"]).selectExpr(
        "node AS internal_asset_id", "group_id", "group_size", "provider_id_count"
    )
