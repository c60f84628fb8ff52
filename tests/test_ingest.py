"""Tests for the records, run metrics and errors that ingestion jobs persist and report."""

import json
from dataclasses import replace
from datetime import date
from random import Random

import pytest

from marketlake.errors import ConfigurationError
from marketlake.plans.ingest import (
    import_changes,
    import_files,
    ingest_exchange,
    ingest_web,
)
from marketlake.plans.lake import Lake
from marketlake.plans.refresh import refresh_files
from marketlake.queries import imports
from marketlake.sources import curated, files
from marketlake.sources.inbox import scan_folder
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    collect_dicts,
    make_input_df,
)
from tests.support.plain_landing import record_id
from tests.support.values import dump_json, load_json

COUNTS_EXPR = "array(extracted_count, inserted_count, skipped_duplicate_count, invalid_count, failed_count)"
MARKET = {
    "exchange_id": "xa",
    "symbol": "AWK/USD",
    "base_asset": "AWK",
    "quote_asset": "USD",
    "order_book_limit": "5",
    "is_active": "true",
}


def responses(spark, *rows: dict):
    defaults = {
        "source": "aggregator",
        "fetched_at": parse_utc("2024-04-01"),
        "http_status": 200,
    }
    return make_input_df(
        spark,
        "api_responses",
        [defaults | {"response_id": n} | row for n, row in enumerate(rows)],
    )


def make_series_file(file_id: int, content: str, uri: str = "in/rates.csv") -> dict:
    return {
        "file_id": file_id,
        "contract_id": "econ_series",
        "input_uri": uri,
        "received_at": parse_utc("2024-04-01"),
        "content": content,
    }


def collect_counts_by(ingestion, key_expr: str) -> dict:
    return dict(
        map(tuple, ingestion.entity_runs.selectExpr(key_expr, COUNTS_EXPR).collect())
    )


def read_verified_payloads(lake: Lake) -> list[dict]:
    """Return the stored payloads, asserting that each is canonical JSON and matches its record ID."""
    rows = collect_dicts(lake.raw.records().orderBy("entity", "loaded_at"))
    for row in rows:
        assert row["payload"] == dump_json(load_json(row["payload"]))
        assert row["id"] == record_id(row | {"payload": load_json(row["payload"])})
    return [json.loads(row["payload"]) for row in rows]


def test_bad_response_fails_only_its_entity_run_and_rerun_inserts_nothing(spark, lake):
    coins_json = (
        '[{"id": "awk", "symbol": "a", "name": "Awk"}, {"id": "bwk"}, {"id": "bwk"}]'
    )
    responses_df = responses(
        spark,
        {"run_id": 1, "entity": "coins_list", "body": coins_json},
        {"run_id": 1, "entity": "global", "body": '{"data": []}'},
        {"run_id": 2, "entity": "coins_list", "body": '[{"id": "lost"}]'},
        {"run_id": 2, "entity": "coins_list", "body": "[]", "http_status": 500},
        {"run_id": 3, "entity": "coins_list", "body": "[]"},
    )
    ingestion = ingest_web(
        lake, responses_df.union(responses_df), ["coins_list", "global"]
    )

    assert collect_counts_by(ingestion, "concat(run_id, entity)") == {
        "1coins_list": [3, 2, 1, 2, 0],
        "1global": [0, 0, 0, 0, 1],
        "2coins_list": [0, 0, 0, 0, 1],
        "3coins_list": [0, 0, 0, 0, 0],
    }
    assert column(ingestion.faults().orderBy("response_id"), "fault") == [
        "wrong_shape",
        "http_error",
    ]

    rerun = ingest_web(Lake(spark, lake.root), responses_df, ["coins_list"])
    assert column(rerun.totals(), COUNTS_EXPR) == [[3, 0, 3, 2, 1]]
    assert lake.log("entity_runs").read().count() == 7


def test_ingest_web_rejects_unknown_entities(spark, lake):
    with pytest.raises(ConfigurationError, match="news"):
        ingest_web(lake, responses(spark), ["coins_list", "news"])


def test_exchange_payloads_include_market_fields_and_raw_response(spark, lake):
    order_book = {
        "nonce": 3,
        "bids": [[9, 1.0, 4], ["9", 1], [8.5, 2]],
        "asks": None,
        "é": "\x1f",
    }
    defaults = {
        "run_id": 1,
        "exchange_id": "xa",
        "symbol": "AWK/USD",
        "fetched_at": parse_utc("2024-04-01"),
    }
    response_rows = [
        defaults
        | {"response_id": 1, "entity": "order_book", "body": json.dumps(order_book)},
        defaults
        | {"response_id": 2, "entity": "ticker", "body": '{"baseVolume": 2.50}'},
    ]
    universe_df = make_input_df(
        spark, "market_universe", [MARKET, MARKET | {"order_book_limit": "20"}]
    )
    ingest_exchange(
        lake, make_input_df(spark, "exchange_responses", response_rows), universe_df
    )

    stored_book, stored_ticker = read_verified_payloads(lake)
    assert stored_book == {
        name: MARKET[name]
        for name in ("exchange_id", "symbol", "base_asset", "quote_asset")
    } | {
        "limit": 20,
        "timestamp": None,
        "datetime": None,
        "nonce": 3,
        "bids": [[9, 1.0], [8.5, 2]],
        "asks": [],
        "best_bid": 9.0,
        "best_ask": None,
        "raw_response": order_book,
    }
    assert (stored_ticker["base_volume"], stored_ticker["raw_response"]) == (
        2.5,
        {"baseVolume": 2.5},
    )


def test_market_universe_requires_all_columns_and_an_active_market(spark):
    universe_df = make_input_df(
        spark, "market_universe", [MARKET | {"is_active": "false"}]
    )
    with pytest.raises(ConfigurationError, match="no active market"):
        curated.get_active_markets(universe_df)
    with pytest.raises(ConfigurationError, match="quote_asset"):
        curated.validate_markets(universe_df.drop("quote_asset"))


def test_parameter_grid_expands_to_distinct_combinations(spark):
    requests_df = curated.expand_parameter_grid(
        spark.range(2), currency=["usd", "eur", "usd"], days=[1, 7, 30]
    )
    assert requests_df.distinct().count() == requests_df.count() == 12
    with pytest.raises(ConfigurationError, match="currency"):
        curated.expand_parameter_grid(spark.range(2), currency=[])


def test_full_import_deduplicates_against_backfilled_rows(spark, lake):
    content = "observation_date,RATE,note\n2024-01-01,1.0,\n2024-01-02,2\n\n2024-01-03,3,x,surplus\nsoon,4,y\n"
    files_df = make_input_df(
        spark,
        "csv_files",
        [make_series_file(1, content), make_series_file(2, "date,RATE\n")],
    )

    backfill = import_files(
        lake, files_df, start=date(2024, 1, 2), end=date(2024, 1, 2)
    )
    assert collect_counts_by(backfill, "run_id") == {
        1: [2, 2, 0, 1, 0],
        2: [0, 0, 0, 0, 1],
    }
    assert column(backfill.faults(), "array(fault, headers)") == [
        ["missing_headers", "observation_date"]
    ]
    assert collect_counts_by(import_files(lake, files_df), "run_id")[1] == [
        4,
        2,
        2,
        1,
        0,
    ]

    short_row, invalid_date_row, blank_note_row, long_row = read_verified_payloads(lake)
    file_meta = {
        "contract": "econ_series",
        "input_uri": "in/rates.csv",
        "identity": {"series_id": "RATE"},
    }
    assert short_row == {
        "observation_date": "2024-01-02",
        "RATE": "2",
        "note": None,
        "_meta": file_meta | {"row_number": 3},
    }
    assert (
        blank_note_row["note"],
        long_row["note"],
        long_row["_meta"]["row_number"],
    ) == ("", "x", 4)
    assert [
        error["type"] for error in invalid_date_row["_meta"]["validation_errors"]
    ] == ["csv_observed_required"]

    with pytest.raises(ConfigurationError, match="after the end"):
        import_files(lake, files_df, start=date(2024, 2, 1), end=date(2024, 1, 1))


def test_row_numbers_are_preserved_across_file_chunks(spark):
    row_count = 2 * files.ROWS_PER_CHUNK + 1
    content = "observation_date,N\n" + "".join(
        f"2024-01-01,{number}\n" for number in range(2, row_count + 2)
    )
    records_df = files.extract_file_records(
        files.validate_files(
            make_input_df(spark, "csv_files", [make_series_file(1, content)])
        )
    )

    numbered_df = records_df.selectExpr(
        "row_number", "CAST(get_json_object(payload, '$.N') AS INT)"
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (number, number) for number in range(2, row_count + 2)
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
@pytest.mark.parametrize("block_bytes", ["1m", "97"])
def test_block_size_does_not_affect_records_or_validation(
    spark, tmp_path, settings, monkeypatch, encoding, block_bytes
):
    rng = Random(1)
    cells = [
        "1",
        "",
        '"a,b"',
        '"two\nlines"',
        '"\r\n\n""\n"',
        'in"ch',
        "é\u0a0a\u4e00",
        '\u010a"',
        "\U0001f60a",
        "x",
    ]
    csv_body = "".join(
        ",".join(rng.choices(cells, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(60)
    )
    contents = {
        "plain.csv": "observation_date,N\r\n" + csv_body + "last,row",
        "tall_header.csv": 'observation_date,"N\n\n\n\nM"\n'
        + csv_body
        + 'left,"open\n\n',
        "headless.csv": "\nobservation_date,N\n" + csv_body[:99],
        "marked.csv": "\ufeffN,observation_date\n1,2",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content, encoding, newline="")
    # Deliberately corrupt the file with bytes that are invalid in both encodings.
    (tmp_path / "broken.csv").write_bytes(
        contents["plain.csv"][:200].encode(encoding) + b"\xdc\xdc"
    )
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    monkeypatch.setattr(
        "marketlake.sources.inbox.LINES_PER_CHUNK", 1_000 if block_bytes == "1m" else 2
    )

    scanned_df = files.validate_files(
        scan_folder(
            spark, tmp_path, replace(files.ECON_SERIES_CONTRACT, encoding=encoding)
        )
    )
    whole_files = [
        make_series_file(0, text, str(tmp_path / name))
        for name, text in (contents | {"broken.csv": None}).items()
    ]
    expected_df = files.validate_files(make_input_df(spark, "csv_files", whole_files))
    assert_same_rows(
        *(
            df.select("input_uri", "verdict", "identity").distinct()
            for df in (scanned_df, expected_df)
        )
    )
    assert_same_rows(
        *(
            files.extract_file_records(df).select("payload")
            for df in (scanned_df, expected_df)
        )
    )


@pytest.mark.parametrize(
    "others",
    [{}, {"full.csv": "observation_date,X\n2024-01-01,1", "mark.csv": "\ufeff"}],
)
def test_all_files_in_folder_are_validated_including_empty_files(
    spark, lake, tmp_path, others
):
    folder = tmp_path / "in box"
    contents = {"empty 100%.csv": ""} | others
    folder.mkdir()
    for name, text in contents.items():
        (folder / name).write_text(text)

    validation_df = import_files(
        lake, scan_folder(spark, folder, files.ECON_SERIES_CONTRACT)
    ).inspected.orderBy("input_uri")
    assert (
        column(validation_df, "fault")
        == ["missing_headers", None, "missing_headers"][: len(contents)]
    )


def test_column_colliding_with_meta_key_preserves_values(spark, lake, tmp_path):
    files_df = make_input_df(
        spark,
        "csv_files",
        [make_series_file(1, "observation_date,_meta\n2024-01-01,5\n")],
    )
    files_df.write.parquet(str(tmp_path / "csv_files.parquet"))
    assert column(imports.import_series_files(spark, tmp_path), "value_text") == ["5"]

    refresh_files(lake, files_df)
    assert read_verified_payloads(lake)[0]["_meta"]["cell"] == "5"
    assert column(lake.read_mart("mart_series_observations"), "value") == [5]


@pytest.mark.parametrize(
    "flaw",
    [
        {"name": "My Files"},
        {"source": "../up"},
        {"delimiter": ", "},
        {"encoding": "runes"},
        {"allow_extra_headers": False},
        {"identity_from": "guesswork"},
        {
            "identity_from": files.FILE_NAME,
            "name_pattern": "(.*)",
            "identity_fields": ("a", "b"),
        },
    ],
)
def test_invalid_contracts_are_rejected(flaw):
    with pytest.raises(ConfigurationError):
        replace(files.ECON_SERIES_CONTRACT, **flaw)


def test_import_changes_writes_one_batch_per_table_and_reports_invalid_rows(
    spark, lake
):
    defaults = {
        "project_id": "Desk A",
        "entity": "notes",
        "payload_json": "1.0",
        "updated_at": "2024-03-02",
    }
    rows = [
        {"id": "kept"},
        {"id": "deleted", "deleted_at": "2024-03-02"},
        {"id": "elsewhere", "project_id": "Desk B"},
        {"id": "at the mark", "updated_at": "2024-03-01T01:00:00+01:00"},
        {"id": "undated", "updated_at": "last week"},
        {"id": "cut", "payload_json": "{"},
    ]
    changes_df = make_input_df(
        spark, "change_records", [defaults | row for row in rows]
    )
    ingestion = import_changes(lake, changes_df, since="2024-03-01")

    faults_df = ingestion.faults().selectExpr("source_record_id", "fault")
    assert dict(map(tuple, faults_df.collect())) == {
        "undated": "bad_updated_at",
        "cut": "bad_payload",
    }
    assert collect_counts_by(ingestion, "source") == {
        "desk_a": [2, 2, 0, 0, 1],
        "desk_b": [1, 1, 0, 0, 0],
    }
    assert len(read_verified_payloads(lake)) == 3
    assert collect_counts_by(import_changes(lake, changes_df), "source")["desk_a"] == [
        4,
        2,
        2,
        0,
        1,
    ]

    with pytest.raises(ConfigurationError, match="ISO time"):
        import_changes(lake, changes_df, since="yesterday")
