"""Detection of unpaired polls: a ticker with no order book in the same polling run, or vice versa.

Tickers and order books are matched with a stream-stream full outer join. The join key includes the
run ID so that a busy market does not become a hot key, and the time range condition lets the
watermark evict each poll from state once it can no longer match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.operators.joins import union_all
from marketlake.plans.lake import Lake
from marketlake.sources.curated import MARKET_KEY
from marketlake.streaming.watermarked import WatermarkedJob

_POLL_ROUND_KEY = ("run_id", *MARKET_KEY)
_POLL_COLUMNS = ("response_id", "run_id", "entity", *MARKET_KEY, "fetched_at")


class UnpairedPolls(WatermarkedJob):
    """Appends to ``results`` each successful poll with no response of the other type for its run and market.

    Two responses match if they were fetched at most ``max_lag_seconds`` apart. A poll that arrives
    behind the watermark is quarantined, even if it is a duplicate, and never retracts a result.
    """

    name = "unpaired_polls"
    input_table = "exchange_responses"
    clock = "fetched_at"
    row_key = ("response_id",)
    result_table = "polls"

    def __init__(
        self, lake: Lake, max_lag_seconds: int = 60, disorder_seconds: int = 60
    ):
        super().__init__(lake, disorder_seconds)
        self._patience = f"INTERVAL {max_lag_seconds} SECONDS"

    def settle(self, watermarked_stream: DataFrame) -> DataFrame:
        tickers = _get_distinct_answered_polls(watermarked_stream, "ticker").alias(
            "ticker"
        )
        books = _get_distinct_answered_polls(watermarked_stream, "order_book").alias(
            "book"
        )
        join_conditions = [
            *(f"ticker.{key} = book.{key}" for key in _POLL_ROUND_KEY),
            f"ticker.fetched_at >= book.fetched_at - {self._patience}",
            f"ticker.fetched_at <= book.fetched_at + {self._patience}",
        ]
        return (
            tickers.join(books, expr(" AND ".join(join_conditions)), "full")
            .filter("ticker.response_id IS NULL OR book.response_id IS NULL")
            .selectExpr(
                *(
                    f"coalesce(ticker.{name}, book.{name}) AS {name}"
                    for name in _POLL_COLUMNS
                )
            )
        )

    def late_reason(self, watermark_micros: int) -> str:
        return f"IF(unix_micros(fetched_at) <= {watermark_micros}, 'behind_watermark', NULL)"

    def held(self) -> DataFrame:
        """Return the polls buffered in the join's state store, with their current ``matched`` flag."""
        store_names = (f"{side}-keyWithIndexToValue" for side in ("left", "right"))
        return union_all(
            self.state("symmetricHashJoin", storeName=store_name).select("value.*")
            for store_name in store_names
        )

    def report(self) -> DataFrame:
        """Return all currently unpaired polls, both finalized and still waiting for a match."""
        return self.results.read().unionByName(
            self.held().filter("NOT matched").select(*_POLL_COLUMNS)
        )


def _get_distinct_answered_polls(
    watermarked_stream: DataFrame, entity: str
) -> DataFrame:
    """Return the polls of ``entity`` that have a response body, deduplicated by response ID."""
    # Filter with explode: a predicate would be pushed down below the watermark operator, and the
    # watermark would then stall whenever this entity receives no data.
    filtered_id_expr = f"explode(IF(entity = '{entity}' AND body IS NOT NULL, array(response_id), NULL)) AS response_id"
    return watermarked_stream.selectExpr(
        filtered_id_expr, *_POLL_COLUMNS[1:]
    ).dropDuplicatesWithinWatermark(["response_id"])
