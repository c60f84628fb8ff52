"""Top-k peers for each coin by correlation of daily returns.

All pairs of coins are compared without materializing a row per pair. Coins are hashed into blocks
of bounded size, and each pair of blocks (a tile) is evaluated with matrix products and emits only
each coin's top peers. The length of a coin's series is bounded by the number of days.
"""

import sys
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PEERS_SCHEMA = "coin_id STRING, peer_id STRING, common_days BIGINT, correlation DOUBLE, rounded DOUBLE"


def find_most_correlated_peers(
    returns: DataFrame, top_k: int = 5, min_days: int = 5, block_coins: int = 1_000
) -> DataFrame:
    """Return each coin's most correlated peers and their ``peer_rank``, given ``returns`` (coin_id, day, own).

    Two coins are compared on their overlapping days. They need at least ``min_days`` of overlap, over
    which neither series is constant. Correlations equal to nine decimal places are treated as ties and
    ordered by ascending peer_id.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        return _top_peers_in_tile(
            tile.sort_by("coin_id").combine_chunks().to_batches()[0], top_k, min_days
        )

    series = aggregate(returns, ["coin_id"], points="collect_list((day, own))").filter(
        f"size(points) >= {min_days}"
    )
    series = materialize(series, "return-series")
    num_blocks = max(ceil(series.count() / block_coins), 1)
    tiles = series.selectExpr(
        "*",
        f"pmod(xxhash64(coin_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS other",
    ).selectExpr(
        "*", f"least(block, other) * {num_blocks} + greatest(block, other) AS tile"
    )
    rank_expr = "row_number() OVER (PARTITION BY coin_id ORDER BY rounded DESC, peer_id) AS peer_rank"
    candidates = tiles.groupBy("tile").applyInArrow(process_tile, _PEERS_SCHEMA)
    return candidates.selectExpr(
        "coin_id", "peer_id", rank_expr, "common_days", "correlation"
    ).filter(f"peer_rank <= {top_k}")


def _top_peers_in_tile(tile: pa.RecordBatch, top_k: int, min_days: int) -> pa.Table:
    days, returns = (field.to_numpy() for field in tile["points"].flatten().flatten())
    unique_days, day_idx = np.unique(days, return_inverse=True)
    values = np.full((len(tile), len(unique_days)), np.nan)
    values[tile["points"].value_parent_indices().to_numpy(), day_idx] = returns

    block = tile["block"].to_numpy()
    left = np.flatnonzero(block <= tile["other"].to_numpy())
    right = np.flatnonzero(block >= tile["other"].to_numpy())
    overlap, correlation = _pairwise_correlations(values, left, right)
    correlation[(overlap < min_days) | (left[:, None] == right)] = np.nan
    directions = [
        (left, right, overlap, correlation),
        (right, left, overlap.T, correlation.T),
    ]
    is_diagonal = tile["block"][0] == tile["other"][0]
    return pa.concat_tables(
        _select_top_peers(tile["coin_id"], *args, top_k)
        for args in directions[is_diagonal:]
    )


def _select_top_peers(
    ids: pa.Array,
    coin_rows: np.ndarray,
    peer_rows: np.ndarray,
    overlap: np.ndarray,
    correlation: np.ndarray,
    top_k: int,
) -> pa.Table:
    rounded = np.nan_to_num(correlation.round(9), nan=-np.inf)
    top_idx = np.argsort(-rounded, axis=1, kind="stable")[:, :top_k]
    coin_idx, rank_idx = np.nonzero(
        np.take_along_axis(np.isfinite(correlation), top_idx, axis=1)
    )
    peer_idx = top_idx[coin_idx, rank_idx]
    return pa.table(
        {
            "coin_id": ids.take(coin_rows[coin_idx]),
            "peer_id": ids.take(peer_rows[peer_idx]),
            "common_days": overlap[coin_idx, peer_idx].astype(np.int64),
            "correlation": correlation[coin_idx, peer_idx],
            "rounded": rounded[coin_idx, peer_idx],
        }
    )


def _pairwise_correlations(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and Pearson correlation for each pair of left and right rows.

    The correlation uses only the columns present in both rows, and is NaN if either is constant on them.
    """
    mask = np.isfinite(values).astype(float)

    def pairwise_dot(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return left_matrix[left] @ right_matrix[right].T

    def variance_product(matrix: np.ndarray) -> np.ndarray:
        scaled_left_var = (
            overlap * pairwise_dot(matrix**2, mask) - pairwise_dot(matrix, mask) ** 2
        )
        return scaled_left_var * (
            overlap * pairwise_dot(mask, matrix**2) - pairwise_dot(mask, matrix) ** 2
        )

    overlap = pairwise_dot(mask, mask)
    # Integer ranks make the constant-series check exact; raw returns are subject to floating-point error.
    ranks = (
        np.array([np.unique(row, return_inverse=True)[1] for row in values.round(14)])
        * mask
    )
    centred = np.nan_to_num(values - np.nanmedian(values, axis=1, keepdims=True))
    scaled_cov = overlap * pairwise_dot(centred, centred) - pairwise_dot(
        centred, mask
    ) * pairwise_dot(mask, centred)
    with np.errstate(divide="ignore", invalid="ignore"):
        return overlap, np.where(
            variance_product(ranks) > 0,
            np.clip(scaled_cov / np.sqrt(variance_product(centred)), -1, 1),
            np.nan,
        )
