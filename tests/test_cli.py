import json

import pytest

from marketlake.cli import main
from marketlake.plans.lake import Lake
from tests.support.frames import parse_utc, make_input_df


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args) -> tuple[int, list]:
        exit_code = main(["--lake", str(tmp_path / "lake"), *map(str, args)])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_import_files_and_query_end_to_end(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "observation_date,RATE\n2024-01-01,4.5\n2024-01-02,.\n2024-02-01,9\n"
    )
    (input_dir / "b.csv").write_text("INDEX,observation_date\r\n100,2024-01-01\r\n")

    exit_code, (totals, build) = run(
        "import-files", "econ_series", input_dir, "--end", "2024-01-31", "--rebuild"
    )
    assert (exit_code, totals["inserted_count"], build["marts"]) == (
        0,
        3,
        ["mart_series_observations"],
    )
    assert run("describe") == (0, [["mart_series_observations"]])

    exit_code, (result,) = run(
        "query", "SELECT count(*), count(value) FROM mart_series_observations"
    )
    assert (exit_code, result["rows"], result["truncated"]) == (0, [[3, 2]], False)
    assert run("query", "SELECT * FROM mart_series_observations") == (2, [])
    assert run("query", "SELECT absent FROM mart_series_observations LIMIT 1") == (
        2,
        [],
    )
    assert run("prune-audit") == (0, [{"kept": 3}])


def test_custom_contract_sets_delimiter_and_encoding(run, lake, tmp_path):
    contract = {
        "delimiter": "|",
        "encoding": "ISO-8859-1",
        "required_headers": ["day", "place"],
        "source": "desks",
        "identity_fields": ["desk", "kind"],
        "name_pattern": r"(\w+)\.(\w+)",
        "key_fields": ["desk", "kind", "place"],
        "time_header": "day",
    }
    (tmp_path / "contracts.json").write_text(json.dumps({"visits": contract}))
    (tmp_path / "fx.txt").write_text(
        "day|place\n2024-01-01|Zürich\n", encoding="latin-1"
    )

    assert run("import-files", "visits", tmp_path / "fx.txt")[0] == 2
    import_args = (
        "import-files",
        "visits",
        tmp_path / "fx.txt",
        "--contracts",
        tmp_path / "contracts.json",
    )
    assert run(*import_args, "--rebuild") == (2, [])
    assert run(*import_args)[0] == 0
    assert Lake(lake.spark, lake.root).raw.records().first()[1:4] == (
        "desks",
        "visits",
        "fx|txt|Zürich",
    )
    assert run("repair") == (0, [{"quarantined": 0, "keys_without_rows": 0}])


def test_curated_list_is_published_even_if_data_tests_fail(run, lake, tmp_path):
    path = tmp_path / "platforms.csv"
    path.write_text(
        'asset_platform_name,internal_asset_platform_id\n"Awk, the ""chain""",awk\nAuk,awk\n'
    )

    exit_code, (build,) = run("load-list", "internal_asset_platforms", path)
    assert (exit_code, build["failed"]) == (
        1,
        [["mart_internal_asset_platforms", "unique_grain"]],
    )
    assert ("awk", 'Awk, the "chain"') in map(
        tuple, lake.read_mart("mart_internal_asset_platforms").collect()
    )
    assert run("load-list", "asset_mappings", path)[0] == 2


def test_streamed_files_support_key_consolidation_sampling_and_change_feed(
    run, spark, tmp_path
):
    for file_id in (1, 2):
        file = {
            "file_id": file_id,
            "contract_id": "econ_series",
            "input_uri": "a.csv",
            "received_at": parse_utc("2024-04-01"),
        }
        batch_df = make_input_df(
            spark,
            "csv_files",
            [file | {"content": f"observation_date,X\n2024-01-0{file_id},1"}],
        )
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))

    exit_code, (progress,) = run(
        "stream", "file_imports", tmp_path / "inbox", "--files-per-batch", 1
    )
    assert (exit_code, progress["last_batch"]) == (0, 1)
    assert run("consolidate-keys") == (0, [{"buckets": 2}])
    assert run("sample", "--size", 5)[1][0]["records"] == 2
    changes = run(
        "publish-changes",
        "2000-01-01",
        "2999-01-01",
        "--mart",
        "mart_series_observations",
    )
    assert changes == (
        0,
        [{"mart": "mart_series_observations", "change": "added", "count": 2}],
    )
    assert run("follow-changes", "mart_series_observations", tmp_path / "copy") == (
        2,
        [],
    )
    run(
        "publish-changes",
        "1970-01-01",
        "2000-01-01",
        "--mart",
        "mart_series_observations",
    )
    assert (
        run("follow-changes", "mart_series_observations", tmp_path / "copy")[1][0][
            "applied"
        ]
        == 2
    )


def test_ingest_feed_reads_declaration_from_json_file(run, spark, tmp_path):
    declaration = {
        "source": "desk",
        "entity": "notes",
        "shape": "list",
        "id_fields": ["id"],
    }
    (tmp_path / "feed.json").write_text(json.dumps(declaration))
    response = {
        "response_id": 1,
        "run_id": 1,
        "fetched_at": parse_utc("2024-04-01"),
        "http_status": 200,
    }
    make_input_df(
        spark, "api_responses", [response | {"body": '[{"id": 1}, {}]'}]
    ).write.parquet(str(tmp_path / "in"))

    exit_code, (totals,) = run("ingest-feed", tmp_path / "feed.json", tmp_path / "in")
    assert (exit_code, totals["inserted_count"], totals["invalid_count"]) == (0, 2, 1)
