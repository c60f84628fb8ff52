"""Tests for API sources configured entirely through a feed declaration."""

import hashlib
import json
from pathlib import Path

import pytest

from marketlake.errors import ConfigurationError
from marketlake.plans.lake import Lake
from marketlake.plans.refresh import refresh_declared_feed
from marketlake.queries.responses import VENUE_QUOTES_DECLARATION
from tests.support.frames import parse_utc, column, make_input_df


def responses(spark, *bodies: tuple[int, str | None], symbol: str = "É😀"):
    defaults = {"entity": "ticker", "exchange_id": "xa", "symbol": symbol}
    rows = [
        defaults
        | {
            "response_id": i,
            "run_id": run_id,
            "body": body,
            "fetched_at": parse_utc(f"2024-03-0{i}"),
        }
        for i, (run_id, body) in enumerate(bodies, start=1)
    ]
    return make_input_df(spark, "exchange_responses", rows + rows[:1])


def hash_json(*values) -> str:
    return hashlib.sha256(
        json.dumps(values, separators=(",", ":"), sort_keys=True).encode()
    ).hexdigest()


def test_single_object_feed_deduplicates_stages_and_emits_completion_events(
    spark, lake
):
    responses_df = responses(
        spark,
        (1, '{"timestamp": 5, "symbol": "theirs"}'),
        (1, '{"timestamp": null}'),
        (1, "{}"),
        (2, '{ "timestamp":5 }'),
        (3, '{"timestamp": 6}'),
        (3, "[]"),
        (4, '{"timestamp": {"b": "é", "a": 1.0}}'),
    )
    ingestion = refresh_declared_feed(
        lake, responses_df, VENUE_QUOTES_DECLARATION
    ).ingestion

    landed_df = (
        ingestion.landed()
        .orderBy("response_id")
        .select("response_id", "source_record_id", "is_valid")
    )
    assert landed_df.collect() == [
        (1, hash_json("xa", "É😀", 5), True),
        (2, None, True),
        (3, None, False),
        (7, hash_json("xa", "É😀", {"a": 1.0, "b": "é"}), True),
    ]
    assert ingestion.faults().select("response_id", "fault").collect() == [
        (6, "wrong_shape")
    ]
    assert refresh_declared_feed(
        Lake(spark, lake.root), responses_df, VENUE_QUOTES_DECLARATION
    ).ingestion.stored.isEmpty()
    assert (
        column(lake.log("completion_events").read(), "event_name")
        == ["raw.venue.quote.completed"] * 2
    )
    staged_df = lake.warehouse.table("stg_venue__quote").read().orderBy("extracted_at")
    assert [
        json.loads(payload)["symbol"] for payload in column(staged_df, "raw_payload")
    ] == ["É😀"] * 3


def test_keyed_object_shape_requires_only_path_and_key_field(spark, lake):
    overrides = {
        "shape": "keyed_object",
        "path": ["rates"],
        "key_field": "day",
        "id_fields": ["day"],
    }
    responses_df = responses(spark, (1, '{"rates": {"mon": {"rate": 1}, "tue": {}}}'))
    stored_df = refresh_declared_feed(
        lake, responses_df, VENUE_QUOTES_DECLARATION | overrides
    ).ingestion.stored
    assert set(column(stored_df, "source_record_id")) == {
        hash_json("mon"),
        hash_json("tue"),
    }


@pytest.mark.parametrize(
    "flaw",
    [
        {"source": "Venue"},
        {"entity": None},
        {"shape": "table"},
        {"shape": "keyed_object"},
        {"id_fields": ["a", "a"]},
        {"id_fields": []},
        {"parameters": "symbol"},
        {"parameters": ["symbol", "symbol"]},
        {"colour": "red"},
    ],
)
def test_invalid_declaration_raises_before_writing(spark, lake, flaw):
    with pytest.raises(ConfigurationError):
        refresh_declared_feed(
            lake, responses(spark, (1, "{}")), VENUE_QUOTES_DECLARATION | flaw
        )
    assert not Path(lake.root).exists()
