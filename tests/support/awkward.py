"""Generate edge-case rows for every input table. All rows are synthetic, and many are deliberately
malformed.

Values are drawn from small pools so that ties, duplicates, nulls and boundary values occur frequently.
"""

import csv
import io
from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests.support.frames import parse_utc, make_raw_row
from tests.support.plain_sources import OHLCV_HEADERS
from tests.support.values import JsonNumber, dump_json

ABSENT = object()
START = parse_utc("2024-03-25")

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Ünï",
    "ｚ",
    "😀",
    'q"uo\\te',
    "a.b c's",
    "tab\t\x1f",
    "{x}",
    "[1]",
    ":1.50",
]
EDGE_CASE_NUMBERS = [
    *map(
        JsonNumber,
        ["0", "-3.5", "1.2e-05", "1E3", "30.0", "30.5", "1e+25", "3000000000"],
    ),
    *[
        "12.50",
        " 7 ",
        "+.5",
        "5.",
        "1e2",
        "0.0000000000000000005",
        "1.123456789012345678501",
    ],
    *["", " ", ".", "n/a", "NaN", "1,5", "1d", "0x1F"],
    *[None, ABSENT, True, [], {}],
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-26",
    " 2024-03-26T23:30:00-02:00 ",
    "2024-03-01 00:00:00",
    "2024-03-01T00:00:00.000001Z",
    "2024-03-26T01:00:00.5+05:30",
    "2024-03-26T10:00",
    "2024-02-30",
    "2024",
    "soon",
    "",
]
INVALID_JSON_TEXTS = [None, "", "{", '{"a": 1} x', "[1] [2]", "{'a': 1}", "1],[2"]
LOAD_TIMES = [
    parse_utc("2024-03-27"),
    parse_utc("2024-03-28T23:59:59.999999"),
    parse_utc("2024-03-29"),
    parse_utc("2024-04-02"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    raw_records = generator.with_copies([generator.raw_record() for _ in range(4000)])
    return {
        "raw_records": raw_records,
        "raw_record_keys": [
            {"id": key, "first_seen_at": START}
            for key in dict.fromkeys(row["id"] for row in raw_records[50:])
        ],
        "extracted_records": generator.extracted_records(),
        "api_responses": generator.with_copies(
            [response for _ in range(400) for response in generator.web_run()]
        ),
        "exchange_responses": generator.with_copies(
            [generator.poll() for _ in range(500)]
        ),
        "csv_files": [
            csv_file for _ in range(120) for csv_file in generator.deliveries()
        ],
        "change_records": [generator.change(index) for index in range(150)],
        "entity_runs": generator.with_copies(
            [generator.entity_run() for _ in range(80)]
        ),
        "audit_lines": [
            {"line_no": generator.number(), "line": generator.audit_line()}
            for _ in range(300)
        ],
        "internal_assets": generator.with_copies(
            [generator.asset() for _ in range(30)]
        ),
        "internal_asset_platforms": [
            {"internal_asset_platform_id": name, "asset_platform_name": name}
            for name in (None, "", " Awk ", "")
        ],
        "asset_mappings": generator.with_copies(
            [generator.mapping() for _ in range(90)]
        ),
        "market_universe": generator.with_copies(
            [generator.market() for _ in range(40)]
        ),
    }


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.number = count(10**9).__next__

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)

    def json(self, value) -> str:
        def drop_absent(node):
            if isinstance(node, dict):
                return {
                    key: drop_absent(child)
                    for key, child in node.items()
                    if child is not ABSENT
                }
            return (
                [drop_absent(child) for child in node if child is not ABSENT]
                if isinstance(node, list)
                else node
            )

        return dump_json(
            drop_absent(value), self.choice([sorted, reversed]), self.choice(["", " "])
        )

    def body(self, value) -> str | None:
        return self.mostly(
            self.json(value),
            [*INVALID_JSON_TEXTS, "null", "[]", "{}", "[3]", '"text"'],
            0.05,
        )

    def text(self, *defaults: str):
        return self.mostly(
            self.choice(defaults), [*EDGE_CASE_TEXTS, None, ABSENT, 12, False, [1, "a"]]
        )

    def price(self):
        return self.mostly(
            self.choice([99, 99.5, 100, 100.0, 100.25, 101, 105, 105.5]),
            EDGE_CASE_NUMBERS,
        )

    def time_text(self, timestamp: datetime):
        return self.mostly(
            timestamp.isoformat(), [*EDGE_CASE_TIMESTAMPS, None, ABSENT, 5]
        )

    def instant(self, step_seconds: float, num_steps: int) -> datetime:
        return START + timedelta(seconds=step_seconds * self.randrange(num_steps))

    def levels(self):
        edge_cases = [[], [100], [100, 2, 3], "level", None, {"0": 1}, [[100], 1]]
        side = [
            self.mostly([self.price(), self.price()], edge_cases)
            for _ in range(self.randrange(4))
        ]
        return self.mostly(side, [None, ABSENT, "none", {}])

    def prices(self, *fields: str) -> dict:
        return {field: self.price() for field in fields}

    def payload(self, entity: str, observed_at: datetime) -> dict:
        coin_id = self.text("awk", "bwk", "cwk")
        epoch_ms = int(observed_at.timestamp() * 1000)
        listing = {
            "id": coin_id,
            "symbol": self.text("awß", "aw"),
            "name": self.text("Awk", "Awk", "Auk"),
        }
        point = {
            "coin_id": coin_id,
            "vs_currency": self.text("usd"),
            "days": self.mostly(30, [90, "30", *EDGE_CASE_NUMBERS]),
            "timestamp_ms": self.mostly(epoch_ms, EDGE_CASE_NUMBERS),
        }
        base_index = self.randrange(1, 9)
        snapshot = {
            "exchange_id": self.text("xa", "xb", "xc"),
            "symbol": self.text("AWK/USD"),
            "base_asset": self.text(f"A{base_index}"),
            "quote_asset": self.choice(
                [
                    f"A{base_index - 1}" if base_index > 1 else "USD",
                    f"A{base_index + 1}",
                ]
            ),
            "timestamp": self.mostly(epoch_ms, EDGE_CASE_NUMBERS),
            "datetime": self.time_text(observed_at),
            "raw_response": self.mostly({"a": 1}, [None, ABSENT, "{}", []]),
        }
        series_id = self.choice(["BASERATE1W", "a.b c's", 'say "x"', "$.x"])
        day = self.mostly(observed_at.date().isoformat(), [*EDGE_CASE_TIMESTAMPS, None])
        identity = {"series_id": self.text(series_id), "asset_slug": coin_id}
        errors = self.mostly(ABSENT, [None, [], [{"type": "x"}], "", {}], 0.3)
        meta = {
            "identity": self.mostly(identity, [None, "x", []]),
            "validation_errors": errors,
        }
        csv_row = {"_meta": self.mostly(meta, [None, ABSENT, "", [1]])}
        provenance = {
            "updated_at": self.time_text(observed_at),
            "deleted_at": self.text(None, "then"),
        }
        match entity:
            case "coins_list" | "asset_platforms_list":
                return listing | {self.choice(EDGE_CASE_TEXTS): {"😀": 1, "ｚ": [None]}}
            case "coins_markets":
                metrics = self.prices(
                    "current_price", "market_cap", "market_cap_rank", "total_supply"
                )
                return listing | metrics | {"last_updated": self.time_text(observed_at)}
            case "global":
                market_caps = self.mostly(
                    self.prices("usd", "eur"),
                    [None, ABSENT, 5, [], {}, '{"usd": 1}'],
                    0.3,
                )
                return self.prices("active_cryptocurrencies", "markets") | {
                    "total_market_cap": market_caps
                }
            case "global_defi":
                fields = ("defi_market_cap", "eth_market_cap", "defi_to_eth_ratio")
                return {
                    field: self.mostly("1.5", EDGE_CASE_NUMBERS, 0.3)
                    for field in fields
                }
            case "coins_ohlc":
                return (
                    point
                    | {"interval": self.text("4h")}
                    | self.prices("open", "high", "low", "close")
                )
            case "coins_market_chart":
                interval = self.text("daily", "daily", "hourly")
                return (
                    point
                    | {"interval": interval}
                    | self.prices("price", "market_cap", "total_volume")
                )
            case "ticker":
                return snapshot | self.prices(
                    "bid", "ask", "last", "vwap", "base_volume", "baseVolume"
                )
            case "order_book":
                order_book = {
                    "bids": self.levels(),
                    "asks": self.levels(),
                    "nonce": self.price(),
                    "limit": 5,
                }
                return snapshot | order_book | self.prices("best_bid", "best_ask")
            case "time_series_daily":
                bar = self.prices(
                    "1. open", "2. high", "3. low", "4. close", "5. volume"
                )
                return bar | {"symbol": coin_id, "trading_date": day}
            case "ohlcv":
                timestamps = {
                    "timestamp": self.time_text(observed_at),
                    "timeLow": self.time_text(observed_at),
                }
                return (
                    csv_row
                    | timestamps
                    | {"name": coin_id}
                    | self.prices("open", "close", "marketCap")
                )
            case "econ_series":
                return csv_row | {"observation_date": day, series_id: self.price()}
        return {"provenance": self.mostly(provenance, [None, "x", []]), "payload": 1}

    def record(self) -> dict:
        entities = {
            "aggregator": [
                "coins_list",
                "asset_platforms_list",
                "global",
                "global_defi",
                "coins_markets",
            ]
            + ["coins_ohlc", "coins_market_chart"] * 3,
            "exchange": ["ticker", "ticker", "order_book"],
            "equities": ["time_series_daily"],
            "csv_import": ["ohlcv", "econ_series"],
            "desk": ["notes", "ticker"],
        }
        source, entity = self.choice(
            [(source, entity) for source in entities for entity in entities[source]]
        )
        time_steps = {
            "coins_ohlc": (14_400, 42),
            "ticker": (5, 200),
            "order_book": (10, 40),
            "ohlcv": (43_200, 14),
        }
        observed_at = self.instant(*time_steps.get(entity, (86_400, 9)))
        return {
            "source": source,
            "entity": entity,
            "payload": self.json(
                self.payload("notes" if source == "desk" else entity, observed_at)
            ),
            "source_record_id": self.mostly(
                f"change-{self.randrange(40)}", [None, None, *EDGE_CASE_TEXTS], 0.2
            ),
            "observed_at": self.mostly(
                observed_at, [None, observed_at + timedelta(microseconds=1)]
            ),
            "extracted_at": self.instant(1_800, 80),
        }

    def raw_record(self) -> dict:
        return make_raw_row(
            **self.record(),
            loaded_at=self.choice(LOAD_TIMES),
            is_valid=self.random() < 0.9,
        )

    def extracted_records(self) -> list[dict]:
        invalid_names = [None, "", "Upper", "line\n", "é", "x" * 65]
        edge_case_payloads = [
            *INVALID_JSON_TEXTS,
            "[]",
            "null",
            ' {"a": 1, "a": 2.0}',
            '{"a": 2.0}',
            '{"\\u0061": 2.00}',
        ]
        base_records = [self.record() for _ in range(500)]
        return [
            record
            | {
                "record_no": self.number(),
                "write_id": 10**6 + self.randrange(150),
                "source": self.mostly(record["source"], invalid_names, 0.03),
                "entity": self.mostly(record["entity"], invalid_names, 0.03),
                "source_record_id": self.mostly(
                    record["source_record_id"], ["😀" * 512, "k" * 513], 0.03
                ),
                "extracted_at": self.choice(
                    [parse_utc("2024-04-02T23:59:59.5"), parse_utc("2024-04-03")]
                ),
                "payload": self.mostly(record["payload"], edge_case_payloads),
                "batch_id": self.mostly(
                    None, ["a", "a", "a", "A", "", "b" * 128, "b" * 129], 0.2
                ),
            }
            for record in self.choices(base_records, k=900)
        ]

    def web_body(self, entity: str):
        def make_point(ms: int, length: int):
            values = [
                self.choice([100, 100.0, JsonNumber("1e2"), 1.5e-7, 2.5e21, -0.0, 0.0])
            ] * (length - 1)
            edge_cases = [
                [ms],
                [ms, *values, 1],
                [ms, *values[1:], "1"],
                [ms, *values[1:], None],
                None,
                {},
            ]
            return self.mostly(
                [self.mostly(ms, [ms + 0.75]), *values], edge_cases, 0.01
            )

        start_ms = int(START.timestamp() * 1000)
        match entity:
            case "coins_ohlc":
                return [
                    make_point(start_ms + 14_400_000 * self.randrange(12), 5)
                    for _ in range(self.randrange(7))
                ]
            case "coins_market_chart":
                days = [
                    start_ms + 86_400_000 * self.randrange(3)
                    for _ in range(self.randrange(4))
                ]
                return {
                    name: [
                        make_point(ms, 2)
                        for ms in self.mostly(self.sample(days, len(days)), [days[1:]])
                    ]
                    for name in ("prices", "market_caps", "total_volumes")
                }
            case "global" | "global_defi":
                return {
                    "data": self.mostly(
                        self.payload(entity, START), [None, [], {}, "{}"], 0.2
                    )
                }
            case "time_series_daily":
                bars = {
                    day: self.mostly(
                        self.payload(entity, START), [{}, {}, {}, None, []]
                    )
                    for day in self.sample(EDGE_CASE_TIMESTAMPS, 3)
                }
                return {
                    "Time Series (Daily)": bars,
                    self.mostly("note", ["Note", "Information"]): None,
                }
        num_items = self.choice([0, 1, 2, 2, 2, 2, 3])
        return [
            self.mostly(self.payload(entity, START), [{}, {}, {}, {}, {}, None])
            for _ in range(num_items)
        ]

    def web_run(self) -> list[dict]:
        entities = [
            "coins_list",
            "asset_platforms_list",
            "global",
            "global_defi",
            "time_series_daily",
        ]
        entity = self.choice(
            entities + ["coins_markets", "coins_ohlc", "coins_market_chart"] * 2
        )
        source = "equities" if entity == "time_series_daily" else "aggregator"
        run_id = self.number()
        return [
            {
                "response_id": self.number(),
                "run_id": run_id,
                "source": self.mostly(source, ["elsewhere"], 0.02),
                "entity": self.mostly(entity, ["news"], 0.02),
                "coin_id": self.mostly("awk", [None, 'b"\x1fé']),
                "symbol": self.mostly("AWK", [None, "É😀\x7f", 'q"\\'], 0.3),
                "vs_currency": self.mostly("usd", [None, "eur"], 0.03),
                "days": self.mostly(30, [None, 90]),
                "page": self.mostly(page, [None, 0, 1, 2, 5], 0.15),
                "per_page": self.mostly(2, [None, 1, 0]),
                "max_pages": self.mostly(3, [None, 2, 0]),
                "fetched_at": self.instant(3_600, 3),
                "http_status": self.mostly(200, [None, 204, 429], 0.04),
                "body": self.body(self.web_body(entity)),
            }
            for page in range(1, 5 if entity == "coins_markets" else 3)
        ]

    def poll(self) -> dict:
        entity = self.choice(["ticker", "order_book"])
        response = self.payload(entity, self.instant(0.25, 8))
        edge_case_timestamps = [
            None,
            ABSENT,
            "1711324800000",
            1711324800000.5,
            0,
            -1,
            True,
        ]
        response["timestamp"] = self.mostly(1711324800250, edge_case_timestamps, 0.5)
        return {
            "response_id": self.number(),
            "run_id": 10**6 + self.randrange(120),
            "entity": self.mostly(entity, ["trades"]),
            "exchange_id": self.choice(["xa", "xb", " xa"]),
            "symbol": f"M{self.randrange(6)}/USD",
            "fetched_at": self.instant(1.5, 2),
            "body": self.body(response),
        }

    def deliveries(self) -> list[dict]:
        contract = self.choice(["ohlcv", "econ_series"])
        if contract == "ohlcv":
            headers = self.sample(OHLCV_HEADERS, len(OHLCV_HEADERS))
            edge_case_filenames = [
                "crypto-ohlcv-AWK-20240301.csv",
                "crypto-ohlcv-a-2024.csv",
                "x/",
            ]
            filename = self.mostly(
                "crypto-ohlcv-awk-2-20240301.csv", edge_case_filenames
            )
        else:
            headers = self.sample(
                ["observation_date", self.mostly("RATE", EDGE_CASE_TEXTS, 0.3)], 2
            )
            filename = "rates.csv"
        headers = self.mostly(
            headers, [headers[1:], [*headers, headers[0]], [*headers, "z", "É"]], 0.25
        )

        def format_line(cells: list[str]) -> str:
            buffer = io.StringIO()
            quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
            csv.writer(
                buffer, delimiter=";" if contract == "ohlcv" else ",", quoting=quoting
            ).writerow(cells)
            return buffer.getvalue()[:-2] + self.choice(
                ["\n", "\r\n", "\n\n", "\r\n\r\n"]
            )

        def make_row() -> str:
            edge_cases = [
                *EDGE_CASE_TEXTS,
                ".",
                "a;b,c",
                "two\nlines",
                "two\r\n\r\nlines",
            ]
            cells = [
                (
                    self.choice(EDGE_CASE_TIMESTAMPS)
                    if header in ("timestamp", "observation_date")
                    else self.mostly(str(self.randrange(9)), edge_cases, 0.2)
                )
                for header in headers
            ]
            malformed_lines = [
                'in"side\n',
                '"closed"late,x;y\n',
                " \n",
                '""\n',
                '"never closed\n',
            ]
            return self.mostly(
                format_line(
                    self.mostly(cells, [cells[:-1], cells[:1], [*cells, "x"]], 0.2)
                ),
                malformed_lines,
            )

        header_line = self.mostly("", ["\ufeff", "\ufeff", "\n"], 0.15) + format_line(
            headers
        )
        rows = [make_row() for _ in range(self.randrange(5))]
        uri_prefix = self.mostly(
            "in/", ["file:///in/", "FILE:///in/", "s3://in/", "https://in/", ""], 0.2
        )
        return [
            {
                "file_id": self.number(),
                "contract_id": self.mostly(contract, ["trades"], 0.03),
                "input_uri": uri_prefix + filename,
                "received_at": self.instant(3_600, 3),
                "content": self.mostly(
                    content, [None, "", content.rstrip("\r\n")], 0.15
                ),
            }
            for content in (
                header_line + "".join(rows),
                header_line + "".join(rows[:-1]) + make_row(),
            )
        ]

    def change(self, index: int) -> dict:
        edge_case_project_ids = [" DESK! ", "Büro 2", "---", "研究", "p" * 65]
        return {
            "id": self.mostly(
                f"change-{index}", [f"{index}" + "é" * 512, f'{index}"\n']
            ),
            "project_id": self.mostly("Desk", edge_case_project_ids, 0.2),
            "entity": self.mostly("notes", ["Notes", "", "notes\n"]),
            "local_id": self.choice(EDGE_CASE_TEXTS),
            "source": self.choice([None, "sheet"]),
            "payload_json": self.mostly(
                '{"b": 1.0, "a": [1e-05]}', ["null", "5", *INVALID_JSON_TEXTS[1:]], 0.2
            ),
            "metadata_json": self.mostly(
                ' {"z": 1, "y": {}}', [None, "", " ", "null", "[]", "0", "{"], 0.4
            ),
            "created_at": "2024-01-01",
            "updated_at": self.mostly(
                self.instant(86_400, 12).isoformat(), EDGE_CASE_TIMESTAMPS, 0.4
            ),
            "deleted_at": self.choice([None, None, "", "2024-04-01"]),
        }

    def entity_run(self) -> dict:
        source, entity = self.choice(
            [
                ("aggregator", "coins_ohlc"),
                ("aggregator", "news"),
                ("csv_import", "ohlcv"),
                ("desk", "global"),
            ]
        )
        metric_names = ("extracted", "inserted", "skipped_duplicate", "invalid")
        return {f"{name}_count": self.randrange(3) for name in metric_names} | {
            "batch_id": str(self.number()),
            "run_id": 10**6 + self.randrange(9),
            "source": source,
            "entity": entity,
            "started_at": self.instant(60, 9),
            "ended_at": parse_utc("2024-05-01"),
            "failed_count": self.mostly(0, [1, 5], 0.2),
        }

    def audit_line(self) -> str | None:
        boundary_timestamps = [
            "2024-03-02",
            "2024-03-02T00:59:59+01:00",
            "2024-03-01T23:00:00-01:00",
            "2025-01-01",
        ]
        event = {
            "timestamp": self.mostly(
                self.time_text(self.instant(600, 400)), boundary_timestamps
            ),
            "sql_sha256": self.text("aa", "AA", "bb"),
            "duration_ms": self.price(),
            "row_count": self.choice([1000, 1000.0, 3, None]),
            "success": self.choice([True, False, "false", 0, None]),
            "error": self.text("PolicyError", "Timeout"),
        }
        return self.body(event)

    def asset(self) -> dict:
        return {
            "internal_asset_id": self.mostly(
                f"awk-{self.randrange(20)}", [None, ""], 0.2
            ),
            "asset_name": self.choice(["Awk", None, ""]),
            "asset_symbol": self.choice(["AWK", None]),
            "asset_type": self.choice(["crypto", "stock", "Stock", " ", None]),
        }

    def mapping(self) -> dict:
        asset_id = self.choice(["awk", "bwk", *(f"shared-{i}" for i in range(12))])
        return {
            "internal_asset_id": self.mostly(
                f"awk-{self.randrange(45)}", [None, "", " "]
            ),
            "provider_source": self.mostly(
                self.choice(["aggregator", "csv_import", "equities"]), [None, ""]
            ),
            "provider_asset_id": self.mostly(
                asset_id, [None, "", " ", f"\t{asset_id}\n", asset_id.upper()], 0.2
            ),
        }

    def market(self) -> dict:
        edge_case_limits = [
            "0",
            "007",
            "20.0",
            "-1",
            "+5",
            "2147483647",
            "2147483648",
            "9" * 40,
            " 5\t",
            "",
        ]
        return {
            "exchange_id": self.choice(["xa", " xa\t", "xb"]),
            "symbol": self.mostly(f"M{self.randrange(5)}/USD", [None, " "]),
            "base_asset": self.mostly("M", ["N", ""]),
            "quote_asset": "USD",
            "order_book_limit": self.mostly("5", edge_case_limits, 0.5),
            "is_active": self.mostly("true", ["TRUE ", "False", "yes", "1", None], 0.4),
        }
