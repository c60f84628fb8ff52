"""Check the query plan properties that affect performance at scale."""

import re
from functools import partial

import pytest

from marketlake.operators import history
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary
from marketlake.queries import analytics, imports, landing, marts, quality, responses
from marketlake.queries.workspace import model
from marketlake.session import materialize

SHUFFLED_PAYLOAD_PATTERN = (
    r"(?m)^\(\d+\) Exchange\nInput.*\b(raw_payload|payload|body)#"
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_staging_pushes_down_filters_and_limits_groups_before_single_shuffle(plan_of):
    plan = plan_of(marts.stage_coin_candles)

    assert "EqualTo(entity,coins_ohlc)" in plan and "EqualTo(is_valid,true)" in plan
    assert "validation_errors" not in plan
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "WindowGroupLimit"),
    ) == (1, 2)


@pytest.mark.parametrize(
    "job, parses, shuffles",
    [
        (analytics.daily_returns, 1, 3),
        (analytics.price_ema, 1, 3),
        (analytics.monthly_stock_bars, 1, 2),
        (analytics.stock_prices_as_known, 1, 1),
        (analytics.ticker_book_asof, 0, 3),
        (quality.candle_gaps, 1, 3),
        (quality.candle_revisions, 0, 3),
        (quality.reconcile_key_registry, 0, 1),
        (imports.check_import_files, 0, 0),
        (landing.validate_payloads, 0, 0),
        (responses.triage_responses, 0, 1),
    ],
)
def test_payloads_are_parsed_once_in_jvm_and_never_shuffled(
    plan_of, job, parses, shuffles
):
    plan = plan_of(job)

    assert (plan.count("from_json("), count_plan_nodes(plan, "Exchange")) == (
        parses,
        shuffles,
    )
    assert not re.search(SHUFFLED_PAYLOAD_PATTERN, plan)
    assert not re.search("EvalPython|Cartesian|NestedLoop|SinglePartition", plan)


def test_asof_join_parses_each_side_once_before_partitioning(
    spark, sample_dir, plan_of, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(df)
        return materialize(df, purpose)

    monkeypatch.setattr(history, "materialize", materialize_spy)
    analytics.ticker_book_asof(spark, sample_dir)
    plans = [plan_of(lambda *_, df=df: df) for df in materialized_dfs]

    assert [
        (plan.count("from_json("), count_plan_nodes(plan, "Exchange")) for plan in plans
    ] == [(2, 2), (0, 2)]
    assert not re.search(SHUFFLED_PAYLOAD_PATTERN, "".join(plans))


@pytest.mark.parametrize(
    "mart", ["mart_order_book_snapshots", "mart_series_observations"]
)
def test_marts_reading_two_payload_sections_parse_payload_once(plan_of, mart):
    assert plan_of(partial(model, name=mart)).count("regexp_replace(payload") == 1


@pytest.mark.parametrize("job", [quality.dq_report, marts.build_all_marts])
def test_multi_model_jobs_scan_raw_records_and_stage_candles_once(
    spark, sample_dir, monkeypatch, job
):
    plans = []
    original_write_getter = type(spark.range(0)).write.fget

    def write_spy(df):
        plans.append(
            df._jdf.queryExecution().optimizedPlan().toString()
            + " ".join(df.inputFiles())
        )
        return original_write_getter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(write_spy))
    job(spark, sample_dir)
    (scan_plan,) = (plan for plan in plans if "raw_records.parquet" in plan)
    assert scan_plan.count("Relation [") == 1
    assert sum(plan.count("provider_default") for plan in plans) == 1


def test_json_canonicalization_uses_single_python_udf_pass(plan_of):
    assert (
        count_plan_nodes(plan_of(landing.raw_record_identity), "ArrowEvalPython") == 1
    )


def test_splits_skewed_key_when_summary_is_too_large_to_broadcast(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    joined_df = join_summary(
        skewed_df, aggregate(skewed_df, ["k"], least="min(v)"), ["k"]
    ).filter("v < least")
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_daily_ranking_applies_partial_top_n_before_shuffle(plan_of):
    assert re.search(
        r"rank\(market_cap_usd#\d+\), 10, Partial",
        plan_of(analytics.market_cap_leaders),
    )
