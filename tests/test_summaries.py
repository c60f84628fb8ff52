"""Subtotals, samples and pivots match pure-Python reference implementations."""

import hashlib
import random
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest

from marketlake.analytics.quotes import pivot_hourly_prices
from marketlake.errors import ConfigurationError
from marketlake.operators.pivot import pivot_declared
from marketlake.operators.sampling import estimate_totals, priority_sample
from marketlake.operators.subtotals import cube_subtotals
from marketlake.quality.audit import draw_sample
from marketlake.storage import local_frame
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    collect_dicts,
    make_input_df,
    make_raw_row,
)


@pytest.mark.parametrize("size", [400, 0])
def test_subtotals_have_exact_distinct_counts_and_distinguish_nulls_from_totals(
    spark, size
):
    rng = random.Random(6)
    column_values = (["x", "y", None], ["x", "z", None], [*range(60), None], "abc")
    rows = [tuple(map(rng.choice, column_values)) for _ in range(size)]
    groups = defaultdict(list)
    for row, (rollup_p, rollup_q) in product(rows, product([0, 1], repeat=2)):
        groups[
            2 * rollup_p + rollup_q,
            None if rollup_p else row[0],
            None if rollup_q else row[1],
        ].append(row)
    expected = [
        {"total_level": level, "p": p, "q": q, "n": len(group_rows)}
        | {
            "ids": len({row[2] for row in group_rows} - {None}),
            "tags": len({row[3] for row in group_rows}),
        }
        for (level, p, q), group_rows in groups.items()
    ]
    facts_df = local_frame(spark, rows, "p STRING, q STRING, id INT, tag STRING")
    assert_same_rows(
        cube_subtotals(facts_df, ["p", "q"], {"n": "1"}, {"ids": "id", "tags": "tag"}),
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_priority_sample_matches_reference_for_any_partitioning(
    spark, partitions, capsys
):
    rng = random.Random(7)
    rows = [
        (stratum, f"k{n}", rng.choice([2, 2, 50, 9_000]))
        for stratum in ("a", None)
        for n in range(300)
    ]
    rows += [("few", f"k{n}", 5) for n in range(20)]

    def compute_priority(row: tuple) -> float:
        return row[2] / (
            (int(hashlib.sha256(f"it's|{row[1]}".encode()).hexdigest()[:13], 16) + 1)
            / 16**13
        )

    expected = []
    for stratum in ("a", None, "few"):
        ranked = sorted(
            (row for row in rows if row[0] == stratum),
            key=compute_priority,
            reverse=True,
        )
        threshold = compute_priority(ranked[20]) if len(ranked) > 20 else 0
        expected += [
            {
                "s": stratum,
                "k": key,
                "w": weight,
                "sample_rank": rank,
                "represents": max(1.0, threshold / weight),
            }
            for rank, (_, key, weight) in enumerate(ranked[:20], start=1)
        ]
    population_df = local_frame(spark, rows, "s STRING, k STRING, w INT").repartition(
        partitions
    )
    assert_same_rows(
        priority_sample(population_df, ["s"], "k", "w", 20, "it's"), expected
    )

    priority_sample(spark.range(10**9), ["id % 3"], "id", "id", 5_000, "").explain()
    assert "5001, Partial" in capsys.readouterr().out


def test_estimates_are_unbiased_with_calibrated_standard_errors(spark):
    exprs = (
        "id DIV 1000 AS trial",
        "id % 1000 AS n",
        "string(id) AS key",
        "20 + id % 1000 DIV 5 AS weight",
    )
    sample_df = priority_sample(
        spark.range(400_000).selectExpr(*exprs), ["trial"], "key", "weight", 100, "seed"
    )
    trials = collect_dicts(
        estimate_totals(
            sample_df, ["trial"], rows="1", fifths="int(n % 5 = 0)", bytes="weight"
        )
    )

    for name, true_total in {"rows": 1_000, "fifths": 200, "bytes": 119_500}.items():
        estimates, errors = (
            [trial[key] for trial in trials] for key in (name, f"{name}_error")
        )
        empirical_stdev = statistics.stdev(estimates)
        assert (
            abs(statistics.mean(estimates) - true_total)
            < 3 * empirical_stdev / len(trials) ** 0.5
        )
        assert statistics.mean(errors) == pytest.approx(empirical_stdev, rel=0.12)
        assert (
            statistics.mean(
                abs(value - true_total) <= 2 * error
                for value, error in zip(estimates, errors)
            )
            > 0.91
        )


def test_audit_sample_takes_all_columns_from_earliest_copy_of_each_record(
    spark, tmp_path
):
    original = make_raw_row("desk", "notes", '{"é":1}', is_valid=False)
    other = make_raw_row("desk", "notes", {})
    duplicate = original | {
        "loaded_at": parse_utc("2024-04-01"),
        "payload": '{ "é": 1 }',
        "is_valid": True,
    }
    sample = draw_sample(
        make_input_df(spark, "raw_records", [duplicate, original, other, original]),
        str(tmp_path),
    )

    expected_df = make_input_df(spark, "raw_records", [original, other])
    assert_same_rows(sample.records.select(expected_df.columns), expected_df)
    assert tuple(sample.estimates.first()) == ("desk", "notes", 2, 2, 0, 1, 0, 10, 0)
    assert draw_sample(expected_df.limit(0), str(tmp_path)).estimates.isEmpty()


def test_pivot_keeps_all_values_and_resolves_schema_without_running_a_job(spark):
    rng = random.Random(8)
    names = ["a", "A", "b.c", "", "é", None]
    cells = {
        (rng.choice([1, 2, 3, None]), rng.choice(names)): rng.choice([5, 6, None])
        for _ in range(20)
    }
    long_df = local_frame(
        spark,
        [(*cell, value) for cell, value in cells.items()],
        "k INT, name STRING, v INT",
    )

    expected = []
    for key in {key for key, _ in cells}:
        values_by_name = {name: value for (k, name), value in cells.items() if k == key}
        row = {"k": key, "value_count": len(values_by_name)} | {
            name: values_by_name.pop(name, None) for name in ("b.c", "a", "never")
        }
        undeclared_names = sorted(
            values_by_name, key=lambda name: (name is not None, name)
        )
        expected.append(
            row
            | {
                "others": [
                    {"name": name, "value": values_by_name[name]}
                    for name in undeclared_names
                ]
            }
        )
    assert_same_rows(
        pivot_declared(long_df, ["k"], "name", "v", ["b.c", "a", "never"]), expected
    )

    failing_df = spark.range(1).selectExpr("id", "string(raise_error('read')) AS name")
    assert pivot_declared(failing_df, ["id"], "name", "id", ["a"]).columns == [
        "id",
        "a",
        "others",
        "value_count",
    ]
    assert pivot_declared(long_df.limit(0), ["k"], "name", "v", []).isEmpty()
    with pytest.raises(ConfigurationError):
        pivot_declared(long_df, ["k"], "name", "v", ["a", "A"])


def test_hourly_price_pivot_serializes_undeclared_exchanges(spark):
    quotes = [
        ("xa", "00:10", "9"),
        ("xa", "00:50", "7"),
        ("xa", "00:55", None),
        ("xc", "00:00", "1e-9"),
    ]
    quotes += [("XB", "00:59:59", "0"), ("xa", "01:00", "-2")]
    rows = [
        (exchange_id, "A", parse_utc(f"2024-03-01T{time}"), price and Decimal(price))
        for exchange_id, time, price in quotes
    ]
    schema = "exchange_id STRING, symbol STRING, observed_at TIMESTAMP, last_price DECIMAL(38, 18)"
    pivoted_df = pivot_hourly_prices(local_frame(spark, rows, schema), ["xa"]).orderBy(
        "hour_start"
    )

    assert (column(pivoted_df, "xa"), column(pivoted_df, "exchange_count")) == (
        [7, -2],
        [3, 1],
    )
    assert column(pivoted_df, "other_prices") == [
        "XB=0.000000000000000000|xc=0.000000001000000000",
        None,
    ]
