"""Streaming jobs produce correct tables after every micro-batch and recover from mid-batch crashes."""

from marketlake.streaming.landing import FileImports, RecordLanding
from marketlake.streaming.rollups import (
    DailyCandles,
    LatestQuotes,
    TickerBookPairs,
    TickerCandles,
)
from tests.support.frames import parse_utc, column, make_raw_row


def poll(entity: str, observed_at: str, **payload) -> dict:
    return make_raw_row(
        "exchange",
        entity,
        {"exchange_id": "xa", "symbol": "AWK/USD"} | payload,
        observed_at=parse_utc(observed_at),
    )


def test_late_corrections_update_and_delete_daily_candles(deliver):
    def make_candle(
        observed_at: str, high: int, extracted_at: str, days: int = 30
    ) -> dict:
        payload = {
            "coin_id": "awk",
            "vs_currency": "usd",
            "days": days,
            "interval": "4h",
            "high": high,
        }
        return make_raw_row(
            "aggregator",
            "coins_ohlc",
            payload,
            observed_at=parse_utc(observed_at),
            extracted_at=parse_utc(extracted_at),
        )

    initial_rows = [
        make_candle("2020-01-01T04:00", 9, "2020-01-02"),
        make_candle("2020-01-01T08:00", 5, "2020-01-02"),
    ]
    initial_rows.append(make_candle("2024-03-01T04:00", 7, "2024-03-02"))
    assert sorted(column(deliver(DailyCandles, initial_rows).days.read(), "high")) == [
        7,
        9,
    ]

    late_rows = [
        make_candle("2020-01-01T04:00", 4, "2024-04-01"),
        make_candle("2020-01-01T08:00", 99, "2020-01-01"),
    ]
    late_rows.append(make_candle("2024-03-01T04:00", 7, "2024-04-01", days=90))
    assert column(deliver(DailyCandles, late_rows, crash=True).days.read(), "high") == [
        5
    ]


def test_older_quote_does_not_overwrite_newer_quote(deliver):
    deliver(
        LatestQuotes,
        [
            poll("ticker", "2024-03-02", bid=2),
            poll("ticker", "2024-01-01", symbol="QUIET", bid=7),
        ],
    )
    job = deliver(LatestQuotes, [poll("ticker", "2024-03-01", bid=1)], crash=True)
    assert sorted(column(job.board.read(), "bid")) == [2, 7]


def test_pair_spanning_midnight_is_written_once_across_batches(deliver):
    ticker = poll("ticker", "2024-03-01T23:59:55")
    books = [
        poll("order_book", "2024-03-02T00:00:05"),
        poll("order_book", "2024-03-02T00:00:05.000001"),
    ]

    assert deliver(TickerBookPairs, [ticker]).pairs.read().isEmpty()
    deliver(TickerBookPairs, books, crash=True).compact()
    job = deliver(TickerBookPairs, [ticker, *books])
    assert column(job.pairs.read(), "lag_micros") == [-10_000_000]


def test_replayed_batch_does_not_duplicate_landed_or_rejected_records(deliver):
    defaults = {
        "write_id": 1,
        "source": "desk",
        "entity": "notes",
        "extracted_at": parse_utc("2024-04-01"),
    }
    records = [
        defaults | {"record_no": 1, "payload": "{}"},
        defaults | {"record_no": 2, "payload": "[]"},
    ]
    job = deliver(RecordLanding, records, crash=True)

    assert (job.lake.raw.records().count(), job.lake.raw.keys().count()) == (1, 1)
    assert column(job.rejected.read(), "record_no") == [2]


def test_replayed_batch_does_not_double_count_ticks(deliver):
    deliver(
        TickerCandles,
        [
            poll("ticker", "2024-03-01T03:59:59", last=5),
            poll("ticker", "2024-03-01T04:00", last=9),
        ],
    )
    job = deliver(
        TickerCandles, [poll("ticker", "2024-03-01T00:00", last=7)], crash=True
    )
    candles = column(job.candles.read(), "array(open, high, low, close, tick_count)")
    assert sorted(candles) == [[7, 7, 5, 5, 2], [9, 9, 9, 9, 1]]


def test_replayed_batch_does_not_duplicate_imports_or_ledger_entries(deliver):
    defaults = {
        "contract_id": "econ_series",
        "input_uri": "a.csv",
        "received_at": parse_utc("2024-04-01"),
    }
    files = [
        defaults
        | {"file_id": 1, "content": "observation_date,X\n2024-01-01,1\nsoon,2"},
        defaults | {"file_id": 2},
    ]
    job = deliver(FileImports, files, crash=True)

    assert sorted(
        column(job.ledger.read(), "array(file_id, row_count, invalid_count)")
    ) == [[1, 2, 1], [2, 0, 0]]
    assert (job.lake.raw.records().count(), job.lake.raw.keys().count()) == (2, 2)
