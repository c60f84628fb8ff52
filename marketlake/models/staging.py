"""Staging views: parse valid raw records into typed columns and deduplicate to the latest version.

Each entity is defined by a single declaration. Payloads are parsed once. Missing, blank, malformed
or out-of-range values become null instead of failing the build; ``quality.payloads`` reports
such values.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

from marketlake.functions.json import (
    extract_raw_containers,
    read_as_text,
    read_with_schema,
)
from marketlake.functions.numbers import AMOUNT, to_number, to_integer
from marketlake.functions.sql import (
    array_of,
    identifier,
    comma_join,
    literal,
    evaluate_once,
    named_struct,
)
from marketlake.functions.times import parse_iso_date, parse_iso_timestamp
from marketlake.landing.store import table_predicate
from marketlake.operators.latest import latest_by
from marketlake.operators.periods import (
    day_partition_expr,
    month_partition_expr,
    year_partition_expr,
)
from marketlake.session import materialize
from marketlake.sources.files import META_FIELD
from marketlake.storage import WHOLE

# Columns that trace a staged row back to its raw record.
LINEAGE_COLUMNS = (
    "extracted_at",
    "loaded_at",
    "raw_record_id",
    "source_record_id",
    "batch_id",
)

# The latest version of a record sorts last by these columns. The id is a deterministic tie-breaker.
RECENCY_ORDER = ("extracted_at", "loaded_at", "raw_record_id")


class FieldType(Enum):
    """The SQL type that a payload field is parsed as."""

    TEXT = "STRING"
    INT = "INT"
    BIGINT = "BIGINT"
    AMOUNT = AMOUNT
    TIME = "TIMESTAMP"
    DATE = "DATE"
    # A malformed order book level keeps its position in the array.
    LEVELS = f"ARRAY<STRUCT<price: {AMOUNT}, amount: {AMOUNT}>>"


@dataclass(frozen=True)
class Field:
    """An output column and the JSON path to its value. The path defaults to the column name."""

    name: str
    read_as: FieldType
    keys: tuple[str, ...] = ()

    @property
    def path(self) -> tuple[str, ...]:
        return self.keys or (self.name,)

    @property
    def leaves(self) -> dict[tuple[str, ...], str]:
        """The JSON paths that must be parsed for this field, mapped to their SQL types."""
        return {
            self.path: (
                "ARRAY<VARIANT>" if self.read_as is FieldType.LEVELS else "STRING"
            )
        }

    @property
    def text(self) -> str:
        """The SQL expression for the field's raw value in the parsed payload ``doc``."""
        return ".".join(["doc", *map(identifier, self.path)])

    def typed(self, amount_type: str) -> str:
        match self.read_as:
            case FieldType.TEXT:
                return f"coalesce(containers[{literal(self.text)}], {self.text})"
            case FieldType.INT | FieldType.BIGINT:
                return to_integer(self.text, self.read_as.name)
            case FieldType.AMOUNT:
                return to_number(self.text, amount_type)
            case FieldType.TIME:
                return parse_iso_timestamp(self.text)
            case FieldType.DATE:
                return parse_iso_date(self.text)
            case FieldType.LEVELS:
                price, amount = (
                    to_number(f"try_variant_get(level, '$[{index}]', 'STRING')")
                    for index in (0, 1)
                )
                return f"transform({self.text}, level -> {named_struct(price=price, amount=amount)})"


@dataclass(frozen=True, kw_only=True)
class FieldWithDefault(Field):
    """A text field that falls back to ``default`` when it is missing, null or empty."""

    default: str | None

    def typed(self, amount_type: str) -> str:
        return f"IF({self.text} <> '', {super().typed(amount_type)}, {literal(self.default)})"


@dataclass(frozen=True)
class IndirectField(Field):
    """A field of an imported file row whose column header is looked up in the payload at ``keys``."""

    @property
    def key(self) -> str:
        return super().text

    @property
    def leaves(self) -> dict[tuple[str, ...], str]:
        return super().leaves | {(META_FIELD, "cell"): "STRING"}

    @property
    def text(self) -> str:
        return f"IF({self.key} = '{META_FIELD}', doc.{META_FIELD}.cell, {_get_member_expr(self.key)})"


def fields(read_as: FieldType, /, *names: str, **renamed: str) -> tuple[Field, ...]:
    """Define top-level fields of one type from plain names and ``column="payload key"`` pairs."""
    payload_keys = {name: name for name in names} | renamed
    return tuple(Field(name, read_as, (key,)) for name, key in payload_keys.items())


def with_fields(
    df: DataFrame, field_specs: Sequence[Field], amount_type: str = AMOUNT
) -> DataFrame:
    """Parse ``payload``, adding a typed column per field and a ``doc`` struct of the raw values."""
    leaf_types = {
        path: sql_type
        for field in field_specs
        for path, sql_type in field.leaves.items()
    }
    typed_exprs = {field.name: field.typed(amount_type) for field in field_specs}
    passthrough = [identifier(name) for name in df.columns if name not in typed_exprs]
    if any(isinstance(field, IndirectField) for field in field_specs):
        entries_expr = evaluate_once(
            f"map_entries({read_as_text('payload', 'MAP<STRING, STRING>')})"
        )
        base_df = df.selectExpr(*passthrough, f"{entries_expr} AS entries")
        doc_expr = _doc_from_entries_expr(leaf_types)
    else:
        base_df = df.selectExpr(*passthrough)
        doc_expr = read_as_text("payload", _build_struct_schema(leaf_types))
    aliased = (f"{expr} AS {identifier(name)}" for name, expr in typed_exprs.items())
    return base_df.selectExpr(
        "*", _parse_payload_expr(doc_expr, field_specs)
    ).selectExpr("* EXCEPT (containers)", *aliased)


def _parse_payload_expr(doc_expr: str, field_specs: Iterable[Field]) -> str:
    """Build a generator expression for ``doc`` and ``containers``, the raw JSON of arrays or objects in text fields."""
    paths = {
        field.text: field.path
        for field in field_specs
        if field.read_as is FieldType.TEXT
    }
    containers_expr = "NULL"
    if paths:
        containers_expr = f"map_from_arrays({array_of(paths)}, {extract_raw_containers('payload', paths.values(), paths)})"
    return f"inline(transform(array({doc_expr}), doc -> {named_struct(doc='doc', containers=containers_expr)}))"


@dataclass(frozen=True)
class StagingView:
    """The typed view of one source and entity.

    Attributes:
        grain: the deduplication key. Rows that share it are versions of the same record.
        period: the partition expression. All versions of a record must fall in the same partition.
        keeps_versions: whether the view's model retains every version instead of only the latest.
    """

    source: str
    entity: str
    grain: tuple[str, ...]
    fields: tuple[Field, ...]
    period: str = WHOLE
    keeps_versions: bool = False

    @property
    def name(self) -> str:
        return f"stg_{self.source}__{self.entity}"

    @property
    def columns(self) -> list[str]:
        """The view's column names, quoted."""
        names = [
            *self.grain,
            *(field.name for field in self.fields),
            *LINEAGE_COLUMNS,
            "raw_payload",
        ]
        return list(map(identifier, dict.fromkeys(names)))

    def valid_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the entity's raw rows that passed validation."""
        return raw_df.filter(
            f"is_valid AND {table_predicate(self.source, self.entity)}"
        )

    def versions(self, raw_df: DataFrame, amount_type: str = AMOUNT) -> DataFrame:
        """Parse all valid rows into typed columns, including superseded versions and duplicates."""
        valid_df = self.valid_rows(raw_df)
        typed_df = (
            with_fields(valid_df, self.fields, amount_type) if self.fields else valid_df
        )
        aliases = {
            "`raw_record_id`": "id AS raw_record_id",
            "`raw_payload`": "payload AS raw_payload",
        }
        return typed_df.selectExpr(*(aliases.get(name, name) for name in self.columns))

    def current(self, raw_df: DataFrame, amount_type: str = AMOUNT) -> DataFrame:
        """Return the latest valid version for each grain key."""
        return self.newest(self.versions(raw_df, amount_type))

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate already typed rows to the latest version for each grain key."""
        return latest_by(versions_df, self.grain, RECENCY_ORDER)

    def settle(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate unless ``keeps_versions`` is set. Applying this incrementally matches a full refresh."""
        return versions_df if self.keeps_versions else self.newest(versions_df)


def build_projected_views(
    raw_df: DataFrame, views: Sequence[StagingView], field_names: Collection[str]
) -> dict[str, DataFrame]:
    """Build several staging models, keyed by name, in one scan and parse that materializes only ``field_names``.

    Grain fields are always included. All other fields and the payload are null.
    """
    view_fields = {
        view: [
            field for field in view.fields if field.name in (*field_names, *view.grain)
        ]
        for view in views
    }
    selected_fields = [field for view in views for field in view_fields[view]]
    leaf_types = {
        path: sql_type
        for field in selected_fields
        for path, sql_type in field.leaves.items()
    }
    predicates = {view: table_predicate(view.source, view.entity) for view in views}
    typed_exprs = (
        f"IF({predicates[view]}, {field.typed(AMOUNT)}, NULL) AS {view.name}_{field.name}"
        for view in views
        for field in view_fields[view]
    )
    metadata_columns = ("source", "entity", "observed_at", *LINEAGE_COLUMNS)
    parsed_df = raw_df.filter(
        f"is_valid AND ({' OR '.join(predicates.values())})"
    ).selectExpr(
        "*",
        "id AS raw_record_id",
        _parse_payload_expr(
            read_as_text("payload", _build_struct_schema(leaf_types)), selected_fields
        ),
    )
    typed_df = materialize(
        parsed_df.selectExpr(*metadata_columns, *typed_exprs),
        "typed-records",
        partition_by=["source", "entity"],
    )

    def build_view(view: StagingView) -> DataFrame:
        exprs = {
            field.name: f"CAST(NULL AS {field.read_as.value})" for field in view.fields
        }
        exprs |= {
            field.name: f"{view.name}_{field.name}" for field in view_fields[view]
        } | {"raw_payload": "string(NULL)"}
        aliases = {
            identifier(name): f"{expr} AS {identifier(name)}"
            for name, expr in exprs.items()
        }
        return view.settle(
            typed_df.filter(predicates[view]).selectExpr(
                *(aliases.get(name, name) for name in view.columns)
            )
        )

    return {view.name: build_view(view) for view in views}


def _build_struct_schema(leaf_types: Mapping[tuple[str, ...], str]) -> str:
    """Build a nested struct DDL string from a mapping of leaf paths to SQL types."""
    members = (
        f"{identifier(key)}: {schema}"
        for key, schema in _build_member_schemas(leaf_types).items()
    )
    return f"STRUCT<{comma_join(members)}>"


def _build_member_schemas(leaf_types: Mapping[tuple[str, ...], str]) -> dict[str, str]:
    subtrees = {
        key: {
            path[1:]: sql_type
            for path, sql_type in leaf_types.items()
            if path[0] == key
        }
        for key, *_ in leaf_types
    }
    return {
        key: subtree.get(()) or _build_struct_schema(subtree)
        for key, subtree in subtrees.items()
    }


def _get_member_expr(key_expr: str) -> str:
    # For duplicate keys the last value must win, but a map lookup would return the first.
    return f"try_element_at(filter(entries, entry -> entry.key = {key_expr}), -1).value"


def _doc_from_entries_expr(leaf_types: Mapping[tuple[str, ...], str]) -> str:
    """Build the ``doc`` expression from a payload already split into ``entries``, parsing only nested members."""
    members = {
        key: (
            _get_member_expr(literal(key))
            if schema == "STRING"
            else read_with_schema(_get_member_expr(literal(key)), schema)
        )
        for key, schema in _build_member_schemas(leaf_types).items()
    }
    return named_struct(**members)


_MARKET_FIELDS = fields(
    FieldType.TEXT, "exchange_id", "symbol", "base_asset", "quote_asset"
)
_POLL_TIME_FIELDS = (
    *fields(FieldType.BIGINT, timestamp_ms="timestamp"),
    *fields(FieldType.TIME, provider_datetime="datetime"),
)
_COIN_FIELDS = fields(
    FieldType.TEXT, coin_id="id", coin_symbol="symbol", coin_name="name"
)

COINS = StagingView("aggregator", "coins_list", ("coin_id",), _COIN_FIELDS)
ASSET_PLATFORMS = StagingView(
    "aggregator",
    "asset_platforms_list",
    ("asset_platform_id",),
    fields(FieldType.TEXT, asset_platform_id="id", asset_platform_name="name"),
)
COIN_MARKETS = StagingView(
    "aggregator",
    "coins_markets",
    ("coin_id", "observed_at"),
    (
        *_COIN_FIELDS,
        *fields(
            FieldType.AMOUNT,
            current_price_usd="current_price",
            market_cap_usd="market_cap",
        ),
        *fields(FieldType.INT, "market_cap_rank"),
        *fields(FieldType.AMOUNT, total_volume_usd="total_volume"),
        *fields(
            FieldType.AMOUNT,
            "price_change_percentage_24h",
            "circulating_supply",
            "total_supply",
        ),
    ),
    day_partition_expr("observed_at"),
)
COIN_CANDLES = StagingView(
    "aggregator",
    "coins_ohlc",
    ("coin_id", "vs_currency", "observed_at"),
    (
        *fields(FieldType.TEXT, "coin_id", "vs_currency"),
        *fields(FieldType.INT, "days"),
        FieldWithDefault("interval", FieldType.TEXT, default="provider_default"),
        *fields(FieldType.BIGINT, "timestamp_ms"),
        *fields(FieldType.AMOUNT, "open", "high", "low", "close"),
    ),
    month_partition_expr("observed_at"),
)
COIN_METRICS = StagingView(
    "aggregator",
    "coins_market_chart",
    ("coin_id", "vs_currency", "interval", "observed_at"),
    (
        *fields(FieldType.TEXT, "coin_id", "vs_currency", "interval"),
        *fields(FieldType.INT, "days"),
        *fields(FieldType.BIGINT, "timestamp_ms"),
        *fields(FieldType.AMOUNT, "price", "market_cap", "total_volume"),
    ),
    month_partition_expr("observed_at"),
)
GLOBAL_TOTALS = StagingView(
    "aggregator",
    "global",
    ("source_record_id", "extracted_at"),
    (
        *fields(FieldType.INT, "active_cryptocurrencies", "markets"),
        Field("total_market_cap_usd", FieldType.AMOUNT, ("total_market_cap", "usd")),
    ),
    month_partition_expr("extracted_at"),
)
DEFI_TOTALS = StagingView(
    "aggregator",
    "global_defi",
    ("source_record_id", "extracted_at"),
    fields(FieldType.AMOUNT, "defi_market_cap", "eth_market_cap", "defi_to_eth_ratio"),
    month_partition_expr("extracted_at"),
)
TICKERS = StagingView(
    "exchange",
    "ticker",
    ("exchange_id", "symbol", "observed_at"),
    (
        *_MARKET_FIELDS,
        *_POLL_TIME_FIELDS,
        *fields(FieldType.AMOUNT, "bid", "ask", last_price="last"),
        *fields(
            FieldType.AMOUNT,
            open_price="open",
            high_price="high",
            low_price="low",
            close_price="close",
        ),
        *fields(FieldType.AMOUNT, "base_volume", "quote_volume", "vwap", "percentage"),
    ),
    day_partition_expr("observed_at"),
)
ORDER_BOOKS = StagingView(
    "exchange",
    "order_book",
    ("exchange_id", "symbol", "observed_at"),
    (
        *_MARKET_FIELDS,
        *fields(FieldType.INT, order_book_limit="limit"),
        *_POLL_TIME_FIELDS,
        FieldWithDefault("nonce", FieldType.TEXT, default=None),
        *fields(FieldType.AMOUNT, "best_bid", "best_ask"),
    ),
    day_partition_expr("observed_at"),
)
# Price levels make up most of an order book payload, so readers that do not need them use ORDER_BOOKS.
FULL_ORDER_BOOKS = replace(
    ORDER_BOOKS, fields=(*ORDER_BOOKS.fields, *fields(FieldType.LEVELS, "bids", "asks"))
)
STOCK_PRICES = StagingView(
    "equities",
    "time_series_daily",
    ("symbol", "trading_date"),
    (
        *fields(FieldType.TEXT, "symbol"),
        *fields(FieldType.DATE, "trading_date"),
        *fields(FieldType.AMOUNT, open_price="1. open", high_price="2. high"),
        *fields(FieldType.AMOUNT, low_price="3. low", close_price="4. close"),
        *fields(FieldType.BIGINT, volume="5. volume"),
    ),
    month_partition_expr("trading_date"),
    # Stock bars get restated, and backtests need point-in-time history.
    keeps_versions=True,
)
SERIES_OBSERVATIONS = StagingView(
    "csv_import",
    "econ_series",
    ("series_id", "date_text"),
    (
        Field("series_id", FieldType.TEXT, ("_meta", "identity", "series_id")),
        *fields(FieldType.TEXT, date_text="observation_date"),
        *fields(FieldType.DATE, "observation_date"),
        IndirectField("value", FieldType.AMOUNT, ("_meta", "identity", "series_id")),
    ),
    year_partition_expr("observation_date"),
)
FILE_OHLCV = StagingView(
    "csv_import",
    "ohlcv",
    ("asset_slug", "timestamp_text"),
    (
        Field("asset_slug", FieldType.TEXT, ("_meta", "identity", "asset_slug")),
        *fields(FieldType.TEXT, timestamp_text="timestamp", source_asset_id="name"),
        *fields(
            FieldType.TIME,
            observed_at="timestamp",
            time_open="timeOpen",
            time_close="timeClose",
        ),
        *fields(FieldType.TIME, time_high="timeHigh", time_low="timeLow"),
        *fields(FieldType.AMOUNT, "open", "high", "low", "close", "volume"),
        *fields(
            FieldType.AMOUNT,
            market_cap="marketCap",
            circulating_supply="circulatingSupply",
        ),
    ),
    month_partition_expr("observed_at"),
)
