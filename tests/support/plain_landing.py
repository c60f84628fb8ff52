"""Pure-Python reference implementation of raw record landing."""

import re
from collections import Counter, defaultdict

from tests.support.values import (
    INVALID_JSON,
    dump_json,
    format_identity_time,
    to_decimal,
    load_json,
    sha256,
    to_datetime,
    to_integer,
)

_POINT_FIELDS = "coin_id:str vs_currency:str interval:str days:int timestamp_ms:int"
_POLL_FIELDS = (
    "exchange_id:str symbol:str base_asset:str quote_asset:str raw_response:object"
)
_POLL_FIELDS += " timestamp:int? datetime:time?"
RULES = {
    "aggregator/coins_list": "id:str symbol:str name:str",
    "aggregator/asset_platforms_list": "id:str name:str",
    "aggregator/global": "active_cryptocurrencies:int markets:int total_market_cap:nums",
    "aggregator/global_defi": "defi_market_cap:str eth_market_cap:str defi_to_eth_ratio:str",
    "aggregator/coins_markets": "id:str symbol:str name:str current_price:num? last_updated:time?",
    "aggregator/coins_ohlc": f"{_POINT_FIELDS} open:num high:num low:num close:num",
    "aggregator/coins_market_chart": f"{_POINT_FIELDS} price:num market_cap:num total_volume:num",
    "exchange/ticker": f"""{_POLL_FIELDS} bid:num? ask:num? last:num? open:num? high:num? low:num? close:num?
        base_volume:num? quote_volume:num? vwap:num? percentage:num?""",
    "exchange/order_book": f"""{_POLL_FIELDS} limit:int bids:levels asks:levels nonce:token?
        best_bid:num? best_ask:num?""",
    "equities/time_series_daily": "symbol:str trading_date:str",
    "csv_import/ohlcv": "_meta:meta",
    "csv_import/econ_series": "_meta:meta",
}


def fits(value, field_type: str) -> bool:
    match field_type, value:
        case ("str" | "token", str()) | ("object", dict()):
            return True
        case "num", _:
            return to_decimal(value) is not None
        case "int" | "token", _:
            return to_integer(value) is not None
        case "time", _:
            return to_datetime(value) is not None
        case "nums", dict():
            return all(fits(item, "num") for item in value.values())
        case "level", list():
            return all(fits(item, "num") for item in value)
        case "levels", list():
            return all(fits(item, "level") for item in value)
        case "meta", dict():
            return value.get("validation_errors") in (None, [], {}, "")
    return False


def find_invalid_fields(source: str, entity: str, payload: dict) -> list[str]:
    rules = (rule.split(":") for rule in RULES.get(f"{source}/{entity}", "").split())
    return [
        name
        for name, field_type in rules
        if not (field_type.endswith("?") and payload.get(name) is None)
        and not fits(payload.get(name), field_type.rstrip("?"))
    ]


def is_valid_name(name: str | None) -> bool:
    return bool(re.fullmatch("[a-z0-9_]{1,64}", name or ""))


def well_formed(records: list[dict]) -> list[dict]:
    """Return the well-formed records in arrival order, each with a parsed payload, an id and an ``is_valid`` flag."""
    parsed_records = []
    for record in sorted(records, key=lambda record: record["record_no"]):
        payload = load_json(record["payload"])
        if (
            is_valid_name(record["source"])
            and is_valid_name(record["entity"])
            and len(record["source_record_id"] or "") <= 512
            and (record["batch_id"] is None or 0 < len(record["batch_id"]) <= 128)
            and isinstance(payload, dict)
        ):
            record = record | {"payload": payload}
            is_valid = not find_invalid_fields(
                record["source"], record["entity"], payload
            )
            parsed_records.append(
                record | {"id": record_id(record), "is_valid": is_valid}
            )
    return parsed_records


def record_id(record: dict) -> str:
    key = record.get("source_record_id")
    observed_at = record.get("observed_at")
    identity = {
        "source": record["source"],
        "entity": record["entity"],
        "source_record_id": key,
        "observed_at": format_identity_time(observed_at),
        "extracted_at": (
            format_identity_time(record["extracted_at"])
            if key is None and not observed_at
            else None
        ),
        "payload_hash": sha256(dump_json(record["payload"])),
    }
    return sha256(dump_json(identity))


def deduplicate_by_id(records: list[dict]) -> list[dict]:
    return list({record["id"]: record for record in reversed(records)}.values())


def known_records(raw_rows: list[dict], keys: list[dict]) -> set[tuple]:
    registered_ids = {key["id"] for key in keys}
    return {
        (row["id"], row["source"], row["entity"])
        for row in raw_rows
        if row["id"] in registered_ids
    }


def outcomes(records: list[dict], raw_rows: list[dict], keys: list[dict]) -> list[dict]:
    parsed_records = well_formed(records)
    batch_ids = defaultdict(set)
    for record in parsed_records:
        batch_ids[record["write_id"]].add(record["batch_id"])
    null_fields = dict.fromkeys(
        ["raw_record_id", "raw_table", "schema_name", "is_valid"]
    )
    results = {
        record["record_no"]: null_fields | {"status": "rejected"} for record in records
    }
    seen = known_records(raw_rows, keys)
    for record in parsed_records:
        if len(batch_ids[record["write_id"]] - {None}) > 1:
            continue
        key = _, source, entity = record["id"], record["source"], record["entity"]
        results[record["record_no"]] = {
            "raw_record_id": record["id"],
            "raw_table": f"{source}.raw_{entity}",
            "schema_name": (
                f"{source}_{entity}" if f"{source}/{entity}" in RULES else None
            ),
            "is_valid": record["is_valid"],
            "status": "skipped" if key in seen else "inserted",
        }
        seen.add(key)
    return [{"record_no": record_no} | result for record_no, result in results.items()]


def write_counts(records: list[dict], results: list[dict]) -> list[dict]:
    write_id_by_record_no = {
        record["record_no"]: record["write_id"] for record in records
    }
    counts = defaultdict(Counter)
    for result in results:
        counts[write_id_by_record_no[result["record_no"]]].update(
            ["received", result["status"], result["is_valid"]]
        )
    counter_keys = {"received": "received", "valid": True, "invalid": False}
    counter_keys |= {"loaded": "inserted", "skipped": "skipped", "failed": "rejected"}
    return [
        {"write_id": write_id}
        | {f"{name}_count": counter[key] for name, key in counter_keys.items()}
        for write_id, counter in counts.items()
    ]


def build_change_rows(changes: list[dict]) -> list[dict]:
    """Return each change row with its raw source and status, plus the payload and record id for landed rows."""
    results = []
    for row in changes:
        source = "_".join(re.findall("[a-z0-9]+", row["project_id"].lower()))
        metadata = load_json(row["metadata_json"] or "null")
        content = load_json(row["payload_json"])
        error_checks = {
            "bad_metadata": not isinstance(metadata, dict | None),
            "bad_project": not source,
            "bad_payload": content is INVALID_JSON,
            "bad_identifier": not is_valid_name(row["entity"])
            or len(source) > 64
            or len(row["id"]) > 512,
        }
        result = {
            "id": row["id"],
            "raw_source": source,
            "entity": row["entity"],
            "status": next(
                (name for name, failed in error_checks.items() if failed), "landed"
            ),
            "is_deleted": row["deleted_at"] is not None,
            "updated_at": to_datetime(row["updated_at"]),
            "payload": None,
        }
        if result["status"] == "landed":
            provenance_columns = row.keys() - {
                "entity",
                "payload_json",
                "metadata_json",
            }
            provenance = {name: row[name] for name in provenance_columns} | {
                "metadata": metadata or {}
            }
            payload = {"payload": content, "provenance": provenance}
            record = {
                "source": source,
                "entity": row["entity"],
                "source_record_id": row["id"],
            }
            result |= {
                "payload": dump_json(payload),
                "raw_record_id": record_id(record | {"payload": payload}),
            }
        results.append(result)
    return results


def merge_changes_into_mirror(changes: list[dict], raw_rows: list[dict]) -> list[dict]:
    versions = []
    for row in raw_rows:
        provenance = load_json(row["payload"]).get("provenance")
        if (
            row["is_valid"]
            and row["source_record_id"] is not None
            and isinstance(provenance, dict)
        ):
            if updated_at := to_datetime(provenance.get("updated_at")):
                key = (row["source"], row["entity"], row["source_record_id"])
                is_deleted = provenance.get("deleted_at") is not None
                versions.append(
                    (updated_at, row["loaded_at"], row["id"], key, is_deleted)
                )
    mirror = {
        key: (updated, deleted, "kept")
        for updated, _, _, key, deleted in sorted(versions)
    }
    for row in build_change_rows(changes):
        key = (row["raw_source"], row["entity"], row["id"])
        if row["status"] == "landed" and row["updated_at"]:
            if key not in mirror or row["updated_at"] > mirror[key][0]:
                action = "updated" if key in mirror else "inserted"
                mirror[key] = (row["updated_at"], row["is_deleted"], action)
    columns = [
        "source",
        "entity",
        "source_record_id",
        "updated_at",
        "is_deleted",
        "action",
    ]
    return [
        dict(zip(columns, key + state, strict=True)) for key, state in mirror.items()
    ]


def select_columns(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
