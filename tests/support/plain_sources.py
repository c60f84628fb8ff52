"""Pure-Python reference parsers for API responses and files. Each record includes its job's output columns."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from urllib.parse import urlparse

from tests.support.plain_landing import (
    find_invalid_fields,
    deduplicate_by_id,
    record_id,
)
from tests.support.values import (
    JsonNumber,
    to_amount,
    from_epoch_ms,
    format_identity_time,
    to_decimal,
    load_json,
    sha256,
    to_text,
    to_datetime,
    to_integer,
)

OHLCV_HEADERS = (
    """timeOpen timeClose timeHigh timeLow name open high low close volume marketCap
    circulatingSupply timestamp""".split()
)


class BadResponseError(Exception):
    pass


def require(condition) -> None:
    if not condition:
        raise BadResponseError


def parse_response_records(
    response: dict, parser: Callable[[dict, object], Iterator[dict]]
) -> list[dict] | None:
    """Parse a response into records, or return None if it is failed or malformed."""
    try:
        require(response.get("http_status", 200) == 200)
        return list(parser(response, load_json(response["body"])))
    except BadResponseError:
        return None


def land(
    responses: list[dict], parser: Callable[[dict, object], Iterator[dict]]
) -> list[dict]:
    """Return the first record for each id, excluding entity runs that contain a bad response."""
    return deduplicate_by_id(_extract(responses, parser)[0])


def compute_run_counts(
    parser: Callable[[dict, object], Iterator[dict]], responses: list[dict]
) -> Iterator[dict]:
    records, failed_runs = _extract(
        get_consumed_pages(responses) if parser is snapshots else responses, parser
    )
    extracted, inserted, invalid = (
        Counter((row["run_id"], row["entity"]) for row in subset)
        for subset in (
            records,
            deduplicate_by_id(records),
            [row for row in records if not row["is_valid"]],
        )
    )
    for run_key, response in {
        (row["run_id"], row["entity"]): row for row in responses
    }.items():
        yield response | {
            "extracted_count": extracted[run_key],
            "inserted_count": inserted[run_key],
            "skipped_duplicate_count": extracted[run_key] - inserted[run_key],
            "invalid_count": invalid[run_key],
            "failed_count": int(run_key in failed_runs),
        }


def _extract(
    responses: list[dict], parser: Callable[[dict, object], Iterator[dict]]
) -> tuple[list[dict], set]:
    records, failed_runs = [], set()
    for _, response in sorted({row["response_id"]: row for row in responses}.items()):
        if (parsed_records := parse_response_records(response, parser)) is None:
            failed_runs.add((response["run_id"], response["entity"]))
        for position, record in enumerate(parsed_records or [], start=1):
            record = (
                response
                | {"position": position, "extracted_at": response["fetched_at"]}
                | record
            )
            is_valid = not find_invalid_fields(
                record["source"], record["entity"], record["payload"]
            )
            records.append(record | {"id": record_id(record), "is_valid": is_valid})
    return [
        row for row in records if (row["run_id"], row["entity"]) not in failed_runs
    ], failed_runs


def filter_by_entities(
    responses: list[dict], source: str, *entities: str
) -> list[dict]:
    return [
        row
        for row in responses
        if row["source"] == source and row["entity"] in entities
    ]


def listed(response: dict, body) -> Iterator[dict]:
    require(isinstance(body, list) and all(isinstance(item, dict) for item in body))
    for item in body:
        name = item.get("name") if isinstance(item.get("name"), str) else None
        yield {
            "payload": item,
            "source_record_id": to_text(item.get("id")),
            "name": name,
        }


def totals(response: dict, body) -> Iterator[dict]:
    require(isinstance(body, dict) and isinstance(data := body.get("data"), dict))
    market_caps = data.get("total_market_cap")
    usd_market_cap = market_caps.get("usd") if isinstance(market_caps, dict) else None
    market_cap = (
        usd_market_cap
        if response["entity"] == "global"
        else data.get("defi_market_cap")
    )
    yield {
        "payload": data,
        "source_record_id": response["entity"],
        "market_cap": to_amount(market_cap),
    }


def get_consumed_pages(responses: list[dict]) -> list[dict]:
    pages_by_run = defaultdict(dict)
    for response in sorted(responses, key=lambda response: response["response_id"]):
        pages_by_run[response["run_id"]].setdefault(response["page"], response)
    consumed_pages = []
    for pages in pages_by_run.values():
        for page_number in count(1):
            if (page := pages.get(page_number)) is None:
                break
            consumed_pages.append(page)
            items = parse_response_records(page, snapshots)
            page_size = 250 if page["per_page"] is None else page["per_page"]
            max_pages = 1 if page["max_pages"] is None else page["max_pages"]
            if items is None or len(items) < page_size or page_number >= max_pages:
                break
    return consumed_pages


def snapshots(response: dict, body) -> Iterator[dict]:
    for record in listed(response, body):
        last_updated = record["payload"].get("last_updated")
        require(not isinstance(last_updated, str) or to_datetime(last_updated))
        price = to_amount(record["payload"].get("current_price"))
        yield record | {
            "observed_at": to_datetime(last_updated),
            "current_price": price,
        }


def _parse_points(value, width: int) -> list[list]:
    require(isinstance(value, list))
    for point in value:
        require(
            isinstance(point, list)
            and [type(item) for item in point] == [JsonNumber] * width
        )
    return [
        [int(to_decimal(ms)), *(float(item.text) + 0.0 for item in rest)]
        for ms, *rest in value
    ]


def _parse_request(response: dict) -> dict:
    request = {name: response[name] for name in ("coin_id", "vs_currency", "days")}
    require(None not in request.values())
    return request


def _build_point_record(payload: dict, *key_parts: str) -> dict:
    ms = payload["timestamp_ms"]
    source_record_id = "|".join(
        [payload["coin_id"], payload["vs_currency"], *key_parts, str(ms)]
    )
    return payload | {
        "payload": payload,
        "source_record_id": source_record_id,
        "observed_at": from_epoch_ms(ms),
    }


def candles(response: dict, body) -> Iterator[dict]:
    request = _parse_request(response) | {"interval": "4h"}
    for point in _parse_points(body, 5):
        yield _build_point_record(
            request | dict(zip(["timestamp_ms", "open", "high", "low", "close"], point))
        )


def chart(response: dict, body) -> Iterator[dict]:
    request = _parse_request(response) | {"interval": "daily"}
    require(isinstance(body, dict))
    metrics = ("price", "market_cap", "total_volume")
    series = {name: dict(_parse_points(body.get(f"{name}s"), 2)) for name in metrics}
    require(len({frozenset(points) for points in series.values()}) == 1)
    for ms in series["price"]:
        values = {name: points[ms] for name, points in series.items()}
        yield _build_point_record(request | {"timestamp_ms": ms} | values, "daily")


def stock_bars(response: dict, body) -> Iterator[dict]:
    require(response["symbol"] is not None and isinstance(body, dict))
    require(not body.keys() & {"Error Message", "Information", "Note"})
    require(isinstance(bars := body.get("Time Series (Daily)"), dict))
    for trading_date, bar in bars.items():
        require(isinstance(bar, dict))
        volume = to_integer(bar.get("5. volume"))
        yield {
            "payload": bar
            | {"trading_date": trading_date, "symbol": response["symbol"]},
            "source_record_id": sha256(
                json.dumps([response["symbol"], trading_date], separators=(",", ":"))
            ),
            "trading_date": trading_date,
            "close_price": to_amount(bar.get("4. close")),
            "volume": volume if volume is not None and abs(volume) < 2**63 else None,
        }


def build_daily_ohlcv(responses: list[dict]) -> list[dict]:
    def get_latest_records(entity: str, parser: Callable) -> dict:
        records = land(filter_by_entities(responses, "aggregator", entity), parser)
        records.sort(
            key=lambda row: (row["extracted_at"], row["response_id"], row["position"])
        )
        return {
            (row["coin_id"], row["vs_currency"], row["observed_at"]): row
            for row in records
        }

    points = get_latest_records("coins_market_chart", chart)
    candles_by_day = defaultdict(list)
    for (coin, currency, ts), candle in sorted(
        get_latest_records("coins_ohlc", candles).items()
    ):
        if candle["days"] == 30:
            candles_by_day[
                coin, currency, ts.replace(hour=0, minute=0, second=0, microsecond=0)
            ].append(candle)
    return [
        points[key]
        | {
            "open": day_candles[0]["open"],
            "high": max(candle["high"] for candle in day_candles),
            "low": min(candle["low"] for candle in day_candles),
            "close": day_candles[-1]["close"],
            "volume": points[key]["total_volume"],
        }
        for key, day_candles in candles_by_day.items()
        if key in points
    ]


def filter_active_polls(
    polls: list[dict], universe: list[dict], entity: str
) -> list[dict]:
    active_markets = set()
    for row in universe:
        row = {name: (value or "").strip() for name, value in row.items()}
        limit = row["order_book_limit"]
        if (
            all(row.values())
            and re.fullmatch("[0-9]+", limit)
            and 0 < int(limit) < 2**31
        ):
            if row["is_active"].lower() == "true":
                active_markets.add((row["exchange_id"], row["symbol"]))
    entity_polls = [poll for poll in polls if poll["entity"] == entity]
    return [
        poll
        for poll in entity_polls
        if (poll["exchange_id"], poll["symbol"]) in active_markets
    ]


def _build_poll_record(response: dict, body, fields: dict) -> dict:
    observed_at = response["fetched_at"]
    if isinstance(body.get("timestamp"), JsonNumber):
        observed_at = from_epoch_ms(to_decimal(body["timestamp"]))
    elif isinstance(body.get("datetime"), str):
        require(observed_at := to_datetime(body["datetime"]))
    market = {name: response[name] for name in ("exchange_id", "symbol")}
    return {
        "source": "exchange",
        "source_record_id": "|".join(
            [response["entity"], *market.values(), format_identity_time(observed_at)]
        ),
        "observed_at": observed_at,
        "payload": fields
        | market
        | {"base_asset": "", "quote_asset": "", "raw_response": body},
    }


def ticker(response: dict, body) -> Iterator[dict]:
    require(isinstance(body, dict))
    volumes = {
        "base_volume": body.get("baseVolume"),
        "quote_volume": body.get("quoteVolume"),
    }
    field_map = {
        "bid": "bid",
        "ask": "ask",
        "last_price": "last",
        "base_volume": "baseVolume",
    }
    yield _build_poll_record(response, body, body | volumes) | {
        k: to_amount(body.get(v)) for k, v in field_map.items()
    }


def order_book(response: dict, body) -> Iterator[dict]:
    require(isinstance(body, dict))
    fields_to_validate = {
        name: body.get(name) for name in ("timestamp", "datetime", "nonce")
    }
    record = _build_poll_record(
        response, body, fields_to_validate | {"limit": 1, "bids": [], "asks": []}
    )
    for side in ("bid", "ask"):
        levels = body.get(f"{side}s") if isinstance(body.get(f"{side}s"), list) else []
        valid = [
            x
            for x in levels
            if isinstance(x, list) and list(map(type, x[:2])) == [JsonNumber] * 2
        ]
        record |= {
            f"{side}_levels": len(valid),
            f"best_{side}": float(valid[0][0].text) if valid else None,
        }
    yield record


def check_file(file: dict) -> dict:
    """Validate a file against its contract and return it with a verdict, plus its identity and rows if valid."""
    contract = file["contract_id"]
    content = file["content"] or ""
    is_ohlcv = contract == "ohlcv"
    buffer = io.StringIO(
        content.removeprefix("\ufeff") if is_ohlcv else content, newline=""
    )
    reader = csv.DictReader(buffer, delimiter=";" if is_ohlcv else ",")
    headers = reader.fieldnames or []
    required_headers = OHLCV_HEADERS if is_ohlcv else ["observation_date"]
    extra_headers = [header for header in headers if header not in required_headers]
    name_match = re.fullmatch(
        r"crypto-ohlcv-([a-z0-9_-]+)-[0-9]{8}\.csv", file["input_uri"].split("/")[-1]
    )
    error_checks = {
        "unknown_contract": contract not in ("ohlcv", "econ_series"),
        "bad_uri": urlparse(file["input_uri"]).scheme not in ("", "file"),
        "no_content": file["content"] is None,
        "bad_name": is_ohlcv and not name_match,
        "missing_headers": set(required_headers) - set(headers),
        "extra_headers": is_ohlcv and set(extra_headers),
        "no_value_column": not is_ohlcv and not extra_headers,
    }
    for verdict, violation in error_checks.items():
        if violation:
            offending_headers = (
                "|".join(sorted(violation)) if isinstance(violation, set) else None
            )
            return file | {
                "verdict": verdict,
                "headers": offending_headers,
                "identity": None,
                "rows": [],
            }
    rows = [
        {name: cell for name, cell in row.items() if name is not None} for row in reader
    ]
    identity = name_match[1] if is_ohlcv else extra_headers[0]
    return file | {"verdict": "ok", "headers": None, "identity": identity, "rows": rows}


def parse_file_rows(files: list[dict], *contracts: str) -> list[dict]:
    results, seen = [], set()
    for file in sorted(map(check_file, files), key=lambda file: file["file_id"]):
        is_ohlcv = file["contract_id"] == "ohlcv"
        identity = file["identity"]
        for row_number, row in enumerate(
            file["rows"] if file["contract_id"] in contracts else [], start=2
        ):
            date_str = row["timestamp" if is_ohlcv else "observation_date"]
            errors = ["csv_observed_required"] * (not to_datetime(date_str)) + [
                "csv_identity_required"
            ] * (not date_str)
            dedup_key = (
                file["input_uri"],
                identity,
                row_number,
                frozenset(row.items()),
            )
            results.append(
                file
                | {
                    "row_number": row_number,
                    "asset_slug": identity,
                    "series_id": identity,
                    "source_record_id": f"{identity}|{date_str or ''}"
                    + f"|{row_number}" * is_ohlcv,
                    "date_text": date_str,
                    "observed_at": to_datetime(date_str),
                    "name": row.get("name"),
                    "close": row.get("close"),
                    "value_text": row.get(identity),
                    "is_valid": not errors,
                    "error_types": ",".join(errors),
                    "status": "skipped" if dedup_key in seen else "inserted",
                }
            )
            seen.add(dedup_key)
    return results
