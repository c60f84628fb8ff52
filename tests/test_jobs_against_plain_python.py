"""Check jobs that depend on exact JSON or CSV quoting against row-by-row Python reference implementations."""

from datetime import date, timezone

import pytest

from marketlake.queries import imports, landing, quality, responses, streams
from tests.support import plain_landing, plain_sources
from tests.support.frames import assert_same_rows, parse_utc, collect_dicts
from tests.support.values import to_amount, dump_json, load_json, sha256


@pytest.fixture
def check(spark, data_dir):
    def run_and_compare(job, expected: list[dict], ignore: tuple[str, ...] = ()):
        result_df = job(spark, data_dir)
        actual_df = result_df.drop(*ignore)
        assert expected
        assert_same_rows(
            actual_df, plain_landing.select_columns(expected, actual_df.columns)
        )
        return result_df

    return run_and_compare


@pytest.mark.parametrize(
    "job, read, entities",
    [
        (
            responses.ingest_coin_catalog,
            plain_sources.listed,
            "aggregator coins_list asset_platforms_list",
        ),
        (
            responses.ingest_global_snapshots,
            plain_sources.totals,
            "aggregator global global_defi",
        ),
        (responses.ingest_coin_candles, plain_sources.candles, "aggregator coins_ohlc"),
        (
            responses.ingest_market_chart,
            plain_sources.chart,
            "aggregator coins_market_chart",
        ),
        (
            responses.ingest_stock_prices,
            plain_sources.stock_bars,
            "equities time_series_daily",
        ),
    ],
)
def test_ingests_api_responses(check, rows_of, job, read, entities):
    entity_responses = plain_sources.filter_by_entities(
        rows_of("api_responses"), *entities.split()
    )
    check(job, plain_sources.land(entity_responses, read))


def test_ingests_pages_until_pagination_stops(check, rows_of):
    pages = plain_sources.filter_by_entities(
        rows_of("api_responses"), "aggregator", "coins_markets"
    )
    expected = plain_sources.land(
        plain_sources.get_consumed_pages(pages), plain_sources.snapshots
    )
    check(responses.ingest_market_pages, expected)


@pytest.mark.parametrize(
    "job, read",
    [
        (responses.ingest_exchange_tickers, plain_sources.ticker),
        (responses.ingest_order_books, plain_sources.order_book),
    ],
)
def test_ingests_polls_for_active_markets(check, rows_of, job, read):
    polls = rows_of("exchange_responses")
    universe = rows_of("market_universe")
    check(
        job,
        plain_sources.land(
            plain_sources.filter_active_polls(polls, universe, read.__name__), read
        ),
    )


def test_lists_invalid_responses(check, rows_of):
    api_rows, polls, universe = map(
        rows_of, ["api_responses", "exchange_responses", "market_universe"]
    )
    responses_by_parser = {
        plain_sources.listed: plain_sources.filter_by_entities(
            api_rows, "aggregator", "coins_list", "asset_platforms_list"
        ),
        plain_sources.totals: plain_sources.filter_by_entities(
            api_rows, "aggregator", "global", "global_defi"
        ),
        plain_sources.candles: plain_sources.filter_by_entities(
            api_rows, "aggregator", "coins_ohlc"
        ),
        plain_sources.chart: plain_sources.filter_by_entities(
            api_rows, "aggregator", "coins_market_chart"
        ),
        plain_sources.stock_bars: plain_sources.filter_by_entities(
            api_rows, "equities", "time_series_daily"
        ),
        plain_sources.ticker: plain_sources.filter_active_polls(
            polls, universe, "ticker"
        ),
        plain_sources.order_book: plain_sources.filter_active_polls(
            polls, universe, "order_book"
        ),
        plain_sources.snapshots: plain_sources.get_consumed_pages(
            plain_sources.filter_by_entities(api_rows, "aggregator", "coins_markets")
        ),
    }
    invalid_responses = {
        (response["entity"], response["response_id"]): {"source": "exchange"} | response
        for parser, entity_responses in responses_by_parser.items()
        for response in entity_responses
        if plain_sources.parse_response_records(response, parser) is None
    }
    check(
        responses.list_bad_responses,
        list(invalid_responses.values()),
        ignore=("fault",),
    )


def test_computes_counts_for_every_entity_run(check, rows_of):
    parsers_by_entities = {
        "aggregator coins_list asset_platforms_list": plain_sources.listed,
        "aggregator global global_defi": plain_sources.totals,
        "aggregator coins_markets": plain_sources.snapshots,
        "aggregator coins_ohlc": plain_sources.candles,
        "aggregator coins_market_chart": plain_sources.chart,
        "equities time_series_daily": plain_sources.stock_bars,
    }
    expected = []
    for entities, parser in parsers_by_entities.items():
        expected += plain_sources.compute_run_counts(
            parser,
            plain_sources.filter_by_entities(
                rows_of("api_responses"), *entities.split()
            ),
        )
    check(responses.ingest_entity_run_counts, expected)


def test_onboarded_feed_deduplicates_records(check, rows_of):
    polls = [
        poll for poll in rows_of("exchange_responses") if poll["entity"] == "ticker"
    ]
    failed_run_ids = {
        poll["run_id"]
        for poll in polls
        if not isinstance(load_json(poll["body"]), dict)
    }
    records = []
    for poll in sorted(
        (poll for poll in polls if poll["run_id"] not in failed_run_ids),
        key=lambda poll: poll["response_id"],
    ):
        payload = load_json(poll["body"]) | {
            name: poll[name] for name in ("exchange_id", "symbol")
        }
        key_values = [
            payload["exchange_id"],
            payload["symbol"],
            payload.get("timestamp"),
        ]
        record = poll | {
            "source": "venue",
            "entity": "quote",
            "payload": payload,
            "extracted_at": poll["fetched_at"],
        }
        record |= {
            "source_record_id": (
                None if None in key_values else sha256(dump_json(key_values))
            )
        }
        ids = dict.fromkeys(["id", "raw_record_id"], plain_landing.record_id(record))
        records.append(record | ids | {"is_valid": "timestamp" in payload})
    check(responses.onboard_web_feed, plain_landing.deduplicate_by_id(records))


def test_builds_daily_ohlcv_from_responses(check, rows_of):
    check(
        responses.refresh_market_data,
        plain_sources.build_daily_ohlcv(rows_of("api_responses")),
    )


def test_validates_import_files(check, rows_of):
    check(
        imports.check_import_files,
        list(map(plain_sources.check_file, rows_of("csv_files"))),
    )


@pytest.mark.parametrize(
    "job, contract",
    [
        (imports.import_ohlcv_files, "ohlcv"),
        (imports.import_series_files, "econ_series"),
    ],
)
def test_imports_csv_files(check, rows_of, job, contract):
    check(job, plain_sources.parse_file_rows(rows_of("csv_files"), contract))


def test_backfill_includes_in_range_and_undated_rows(check, rows_of):
    def is_undated_or_in_range(row: dict) -> bool:
        observed_at = row["observed_at"]
        return not observed_at or date(2024, 3, 1) <= observed_at.astimezone(
            timezone.utc
        ).date() <= date(2024, 3, 25)

    rows = plain_sources.parse_file_rows(rows_of("csv_files"), "ohlcv", "econ_series")
    check(imports.backfill_file_range, list(filter(is_undated_or_in_range, rows)))


def test_builds_observations_from_series_files(check, rows_of):
    rows = plain_sources.parse_file_rows(rows_of("csv_files"), "econ_series")
    rows.sort(key=lambda row: (row["received_at"], row["file_id"], row["row_number"]))
    latest_by_key = {
        (row["series_id"], row["date_text"]): row
        | {
            "observation_date": row["observed_at"].astimezone(timezone.utc).date(),
            "value": to_amount(row["value_text"]),
            "extracted_at": row["received_at"],
        }
        for row in rows
        if row["is_valid"] and row["status"] == "inserted"
    }
    check(imports.refresh_series_from_files, list(latest_by_key.values()))


def test_exports_with_different_file_dates_do_not_overwrite_each_other(check, rows_of):
    rows = plain_sources.parse_file_rows(rows_of("csv_files"), "ohlcv")
    latest_by_key = {}
    for row in sorted(
        rows, key=lambda row: (row["received_at"], row["file_id"], row["row_number"])
    ):
        if row["is_valid"] and row["status"] == "inserted":
            identity = {
                "asset_slug": row["asset_slug"],
                "file_date": row["input_uri"][-12:-4],
            }
            metadata = {name: row[name] for name in ("input_uri", "row_number")}
            metadata |= {"contract": "exports", "identity": identity}
            record = (
                row
                | identity
                | {
                    "source": "vendor",
                    "entity": "bars",
                    "close": to_amount(row["close"]),
                }
            )
            record["source_record_id"] = "|".join(
                [*identity.values(), row["date_text"]]
            )
            record["payload"] = row["rows"][row["row_number"] - 2] | {"_meta": metadata}
            latest_by_key[record["source_record_id"]] = record | {
                "raw_record_id": plain_landing.record_id(record)
            }
    check(imports.onboard_file_source, list(latest_by_key.values()))


def test_streamed_files_are_recorded_in_ledger_exactly_once(check, rows_of):
    ledger = []
    for file in rows_of("csv_files"):
        rows = plain_sources.parse_file_rows([file], "ohlcv", "econ_series")
        timestamps = [row["observed_at"] for row in rows if row["observed_at"]]
        ledger.append(
            file
            | {
                "accepted": plain_sources.check_file(file)["verdict"] == "ok",
                "row_count": len(rows),
                "invalid_count": len(rows) - len(timestamps),
                "first_observed_at": min(timestamps, default=None),
                "last_observed_at": max(timestamps, default=None),
            }
        )
    check(streams.stream_file_imports, ledger)


def test_imports_change_table(check, rows_of):
    check(
        imports.import_change_table,
        plain_landing.build_change_rows(rows_of("change_records")),
    )


def test_imports_changes_after_watermark(check, rows_of):
    existing_keys = plain_landing.known_records(
        rows_of("raw_records"), rows_of("raw_record_keys")
    )
    expected = []
    for row in plain_landing.build_change_rows(rows_of("change_records")):
        if (
            row["status"] == "landed"
            and row["updated_at"]
            and row["updated_at"] > parse_utc("2024-03-01")
        ):
            is_duplicate = (
                row["raw_record_id"],
                row["raw_source"],
                row["entity"],
            ) in existing_keys
            expected.append(row | {"status": "skipped" if is_duplicate else "inserted"})

    assert {row["status"] for row in expected} == {"inserted", "skipped"}
    check(imports.import_changes_since, expected)


def test_merges_changes_into_mirror(check, rows_of):
    expected = plain_landing.merge_changes_into_mirror(
        rows_of("change_records"), rows_of("raw_records")
    )
    check(imports.merge_change_mirror, expected)


@pytest.fixture(scope="module")
def sound(rows_of):
    return plain_landing.well_formed(rows_of("extracted_records"))


@pytest.fixture(scope="module")
def outcomes(rows_of):
    return plain_landing.outcomes(
        *map(rows_of, ["extracted_records", "raw_records", "raw_record_keys"])
    )


def test_validates_payloads(check, sound):
    expected = [
        record
        | {
            "field": field_name,
            "schema_name": f"{record['source']}_{record['entity']}",
            "is_missing": field_name not in record["payload"],
        }
        for record in sound
        for field_name in plain_landing.find_invalid_fields(
            record["source"], record["entity"], record["payload"]
        )
    ]
    errors = collect_dicts(
        check(landing.validate_payloads, expected, ignore=("error_type", "message"))
    )

    assert all(error["message"] and error["error_type"] for error in errors)
    assert all(
        (error["error_type"] == "missing") == error["is_missing"] for error in errors
    )


def test_computes_record_ids_and_payload_hashes(check, sound):
    canonical_payloads = [dump_json(record["payload"]) for record in sound]
    expected = [
        record
        | {
            "canonical_payload": payload,
            "payload_hash": sha256(payload),
            "raw_record_id": record["id"],
        }
        for record, payload in zip(sound, canonical_payloads, strict=True)
    ]
    check(landing.raw_record_identity, expected)


def test_resolves_one_batch_id_per_write(check, sound):
    expected = []
    for write_id in {record["write_id"] for record in sound}:
        records = [record for record in sound if record["write_id"] == write_id]
        declared_id = next(
            (record["batch_id"] for record in records if record["batch_id"]), None
        )
        conflicts = [
            record["record_no"]
            for record in records
            if record["batch_id"] not in (None, declared_id)
        ]
        expected.append(
            {
                "write_id": write_id,
                "record_count": len(records),
                "declared_batch_id": declared_id,
                "conflict_count": len(conflicts),
                "first_conflict_no": min(conflicts, default=None),
            }
        )
    writes = collect_dicts(
        check(landing.resolve_batch_ids, expected, ignore=("effective_batch_id",))
    )

    batch_ids = [write["effective_batch_id"] for write in writes]
    for write in writes:
        effective_id = write["effective_batch_id"]
        if write["declared_batch_id"]:
            assert effective_id == write["declared_batch_id"]
        else:
            assert 0 < len(effective_id) <= 128 and batch_ids.count(effective_id) == 1


def test_lands_records_in_existing_store(check, outcomes):
    check(landing.land_raw_records, outcomes)


def test_counts_outcomes_per_write(check, rows_of, outcomes):
    check(
        landing.write_results,
        plain_landing.write_counts(rows_of("extracted_records"), outcomes),
    )


def test_resumed_landing_matches_uninterrupted_run(check, sound):
    batched_records = [
        record
        | {
            "batch_no": 1 if record["extracted_at"] < parse_utc("2024-04-03") else 2,
            "key_count": 1,
        }
        for record in sound
    ]
    batched_records.sort(key=lambda record: record["batch_no"])
    check(
        landing.resume_stopped_landing, plain_landing.deduplicate_by_id(batched_records)
    )


def test_streamed_records_are_stored_exactly_once(check, sound):
    stored_df = check(
        streams.stream_land_records,
        plain_landing.deduplicate_by_id(sound),
        ("extracted_at",),
    )

    input_keys = {(record["id"], record["extracted_at"]) for record in sound}
    assert {
        (row["id"], row["extracted_at"]) for row in collect_dicts(stored_df)
    } <= input_keys


def test_revalidates_stored_records(check, rows_of):
    results_by_entity = {}
    for row in rows_of("raw_records"):
        record = row | {"payload": load_json(row["payload"])}
        is_valid = not plain_landing.find_invalid_fields(
            row["source"], row["entity"], record["payload"]
        )
        wrong_id = None if plain_landing.record_id(record) == row["id"] else row["id"]
        results_by_entity.setdefault((row["source"], row["entity"]), []).append(
            (wrong_id, row["is_valid"], is_valid)
        )
    expected = [
        {
            "source": source,
            "entity": entity,
            "row_count": len(results),
            "wrong_id_count": sum(wrong_id is not None for wrong_id, _, _ in results),
            "first_wrong_id": min(
                (wrong_id for wrong_id, _, _ in results if wrong_id), default=None
            ),
            "now_invalid_count": sum(
                was_valid and not is_valid for _, was_valid, is_valid in results
            ),
            "now_valid_count": sum(
                is_valid and not was_valid for _, was_valid, is_valid in results
            ),
        }
        for (source, entity), results in results_by_entity.items()
    ]
    check(quality.recheck_raw_store, expected)
