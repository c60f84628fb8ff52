"""Streaming jobs that incrementally maintain tables derived from raw records."""

from pyspark.sql import DataFrame

from marketlake.functions.sql import comma_join
from marketlake.functions.times import period_number, period_start
from marketlake.models.marts import COIN_DAY_KEYS
from marketlake.models.staging import COIN_CANDLES, ORDER_BOOKS, RECENCY_ORDER, TICKERS
from marketlake.operators.asof import band_join
from marketlake.operators.candles import PRICE_COLUMNS, aggregate_candles
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.operators.periods import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_partition_expr,
    collect_partitions,
    explode_nearby_periods,
    collect_periods,
)
from marketlake.plans.incremental import (
    CANDLE_PARTITION,
    merge_daily_candles,
    get_affected_days,
)
from marketlake.plans.lake import Lake
from marketlake.plans.upserts import replace_rows, upsert
from marketlake.session import materialize
from marketlake.sources.curated import MARKET_KEY
from marketlake.storage import PartitionedTable, Table
from marketlake.streaming.job import HistoryTable, StreamJob, append_idempotent

_POLL_KEY = (*MARKET_KEY, "observed_at")


class DailyCandles(StreamJob):
    """Maintains ``days``, the daily OHLC per coin, so that it matches a full rebuild after every batch."""

    name = "daily_candles"
    input_table = "raw_records"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.days = PartitionedTable(self.spark, f"{self.root}/days", CANDLE_PARTITION)
        self._versions = HistoryTable(self, "versions")

    def transform(self, stream: DataFrame) -> DataFrame:
        versions = COIN_CANDLES.versions(stream).dropna(subset=COIN_DAY_KEYS)
        return versions.selectExpr(
            *COIN_DAY_KEYS, "days", "`interval`", *PRICE_COLUMNS, *RECENCY_ORDER
        )

    def handle(self, batch: DataFrame, batch_no: int) -> None:
        new_versions = self._versions.add(COIN_CANDLES.newest(batch), batch_no)
        merge_daily_candles(
            self.days,
            self._versions.read(collect_periods(new_versions, SECONDS_PER_DAY)),
            get_affected_days(new_versions),
        )


class TickerCandles(StreamJob):
    """Maintains ``candles``: four-hour candles per market, aggregated from deduplicated price ticks."""

    name = "ticker_candles"
    input_table = "raw_records"
    PERIOD_SECONDS = 4 * 3_600

    def __init__(self, lake: Lake):
        super().__init__(lake)
        week_partition = day_partition_expr("date_trunc('WEEK', period_start)")
        self.candles = PartitionedTable(
            self.spark, f"{self.root}/candles", week_partition
        )
        self._ticks = HistoryTable(self, "ticks")

    def transform(self, stream: DataFrame) -> DataFrame:
        period_expr = (
            f"{period_start('observed_at', self.PERIOD_SECONDS)} AS period_start"
        )
        return (
            TICKERS.versions(stream)
            .selectExpr(*_POLL_KEY, "last_price", period_expr)
            .dropna()
        )

    def handle(self, batch: DataFrame, batch_no: int) -> None:
        keys = [*MARKET_KEY, "period_start"]
        new_ticks = self._ticks.add(batch.distinct(), batch_no)
        affected_keys = new_ticks.selectExpr(*keys).distinct()
        ticks = self._ticks.read(collect_periods(new_ticks, self.PERIOD_SECONDS)).join(
            affected_keys, keys, "semi"
        )
        candles = aggregate_candles(
            ticks.drop("batch_no").distinct(),
            keys,
            "struct(observed_at, last_price)",
            ["last_price"] * 4,
            tick_count="count(*)",
        )
        replace_rows(
            self.candles,
            affected_keys,
            candles,
            keys,
            collect_partitions(new_ticks, self.candles.partition),
        )


class LatestQuotes(StreamJob):
    """Maintains ``board``: the latest quote for each market.

    The state is only one row per market, so it is kept in Spark's state store. Each batch emits
    only the markets that appear in its input.
    """

    name = "latest_quotes"
    input_table = "raw_records"
    output_mode = "update"
    state_partitions = 4

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.board = PartitionedTable(self.spark, f"{self.root}/board")

    def transform(self, stream: DataFrame) -> DataFrame:
        quote_expr = "struct(observed_at, bid, ask, last_price, raw_record_id)"
        latest_quote_expr = (
            f"max_by({quote_expr}, struct(observed_at, {comma_join(RECENCY_ORDER)}))"
        )
        tickers = TICKERS.versions(stream).dropna(subset=_POLL_KEY)
        return aggregate(tickers, MARKET_KEY, quote=latest_quote_expr).selectExpr(
            *MARKET_KEY, "quote.*"
        )

    def handle(self, batch: DataFrame, batch_no: int) -> None:
        upsert(self.board, batch, MARKET_KEY)


class TickerBookPairs(StreamJob):
    """Joins tickers to order books of the same market within ``MAX_LAG_SECONDS`` and appends to ``pairs``.

    Each pair is written once, by the first batch in which both of its sides are available.
    """

    name = "ticker_book_pairs"
    input_table = "raw_records"
    MAX_LAG_SECONDS = 10

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.pairs = Table(self.spark, f"{self.root}/pairs")
        self._polls = HistoryTable(self, "polls")

    def transform(self, stream: DataFrame) -> DataFrame:
        views_by_side = {"ticker": TICKERS, "book": ORDER_BOOKS}
        return union_all(
            view.versions(stream)
            .selectExpr(*_POLL_KEY, "raw_record_id", f"'{side}' AS side")
            .dropna()
            for side, view in views_by_side.items()
        )

    def handle(self, batch: DataFrame, batch_no: int) -> None:
        candidate_polls = self._polls_near(self._polls.add(batch.distinct(), batch_no))
        polls = aggregate(
            candidate_polls,
            [*_POLL_KEY, "raw_record_id", "side"],
            first_batch="min(batch_no)",
        )
        polls = materialize(polls, "nearby-polls")
        tickers, books = (
            polls.filter(f"side = '{side}'").selectExpr(
                *MARKET_KEY,
                f"raw_record_id AS {side}_id",
                f"observed_at AS {side}_observed_at",
                f"first_batch = {batch_no} AS {side}_is_new",
            )
            for side in ("ticker", "book")
        )
        time_columns = ("ticker_observed_at", "book_observed_at")
        new_pairs = union_all(
            band_join(
                tickers.filter(ticker_filter),
                books.filter(book_filter),
                MARKET_KEY,
                *time_columns,
                self.MAX_LAG_SECONDS,
            )
            for ticker_filter, book_filter in [
                ("ticker_is_new", "TRUE"),
                ("NOT ticker_is_new", "book_is_new"),
            ]
        ).selectExpr(
            *MARKET_KEY,
            "ticker_id",
            "book_id",
            *time_columns,
            "unix_micros(ticker_observed_at) - unix_micros(book_observed_at) AS lag_micros",
        )
        append_idempotent(self.pairs, new_pairs, batch_no)

    def _polls_near(self, new_polls: DataFrame) -> DataFrame:
        """Return polls from all batches in the markets and time buckets that the new polls can join with."""
        max_lag = self.MAX_LAG_SECONDS
        buckets = new_polls.selectExpr(
            *MARKET_KEY,
            f"{explode_nearby_periods('observed_at', max_lag, max_lag)} AS slice",
        ).distinct()
        stored_polls = self._polls.read(
            collect_periods(new_polls, SECONDS_PER_HOUR, margin_seconds=max_lag)
        )
        bucketed_polls = stored_polls.selectExpr(
            "*", f"{period_number('observed_at', max_lag)} AS slice"
        )
        return bucketed_polls.join(buckets, buckets.columns, "semi")
