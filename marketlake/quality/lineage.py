"""Row-level lineage from landed raw records to the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlake.landing.store import table_predicate
from marketlake.models.catalog import CATALOG, STAGING_VIEWS
from marketlake.models.staging import COIN_CANDLES, COIN_METRICS, StagingView
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.plans.warehouse import partition_by_entity
from marketlake.session import materialize

BATCH_KEY = ["source", "entity", "batch_id"]

# Marts whose rows each trace back to a day's latest candle. All other marts have one row per staged row.
_CANDLE_MARTS = ("mart_coin_ohlc_daily", "mart_coin_ohlcv_daily")


def compute_batch_lineage(raw_df: DataFrame) -> DataFrame:
    """Count each batch's invalid, unmodelled, staged and superseded rows, and the mart rows it produced."""
    modelled_entities = [(view.source, view.entity) for view in STAGING_VIEWS]
    tables = {"raw_records": partition_by_entity(raw_df, modelled_entities)}
    for name in (COIN_CANDLES.name, COIN_METRICS.name, _CANDLE_MARTS[0]):
        tables[name] = materialize(
            CATALOG.evaluate(name, tables).withColumn("raw_payload", lit("")), name
        )

    def select_lineage_flags(name: str, view: StagingView, **flags: int) -> DataFrame:
        key_exprs = (
            f"'{view.source}' AS source",
            f"'{view.entity}' AS entity",
            "batch_id",
        )
        return CATALOG.evaluate(name, tables).selectExpr(
            *key_exprs, *(f"{value} AS {column}" for column, value in flags.items())
        )

    flag_dfs = [raw_df.select(*BATCH_KEY, "is_valid")]
    flag_dfs += [
        select_lineage_flags(
            view.name, view, staged=1, in_marts=int(view is not COIN_CANDLES)
        )
        for view in STAGING_VIEWS
    ]
    flag_dfs += [
        select_lineage_flags(name, COIN_CANDLES, in_marts=1) for name in _CANDLE_MARTS
    ]
    is_modelled = " OR ".join(table_predicate(*pair) for pair in modelled_entities)
    return aggregate(
        union_all(flag_dfs),
        BATCH_KEY,
        row_count="count(is_valid)",
        invalid_count="count_if(NOT is_valid)",
        unmodelled_count=f"IF({is_modelled}, 0, count_if(is_valid))",
        staged_count="count(staged)",
        superseded_count=f"IF({is_modelled}, count_if(is_valid) - count(staged), 0)",
        mart_rows="coalesce(sum(in_marts), 0)",
    )


def count_fresh_mart_rows(
    marts: Mapping[str, DataFrame], landed_df: DataFrame
) -> DataFrame:
    """Count each mart's rows that originate from ``landed_df``, as ``fresh_rows``.

    The same id may also have landed earlier, so the join key includes whichever of ``loaded_at`` and
    ``last_seen_at`` the mart has.
    """
    landed_keys_df = landed_df.selectExpr(
        "id AS raw_record_id", "loaded_at", "extracted_at AS last_seen_at"
    )
    landed_keys_df = materialize(landed_keys_df, "landed-rows")
    return union_all(
        mart_df.join(
            landed_keys_df,
            [column for column in landed_keys_df.columns if column in mart_df.columns],
            "semi",
        ).selectExpr(f"'{mart_name}' AS mart", "count(*) AS fresh_rows")
        for mart_name, mart_df in marts.items()
    )
