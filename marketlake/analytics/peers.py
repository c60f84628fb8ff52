"""K-means clustering of coins into peer groups by daily price range and turnover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.numbers import safe_divide
from marketlake.functions.sql import array_of, comma_join, literal
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize
from marketlake.storage import local_frame

FEATURE_COLUMNS = ("mean_range", "mean_turnover")

_MAX_ITERATIONS = 25
# K-means has converged when an iteration reduces every run's cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005

Centroids = Sequence[Sequence[float]]


def build_coin_profiles(ohlcv: DataFrame) -> DataFrame:
    """Compute each coin's mean daily range and mean turnover from the USD rows of ``mart_coin_ohlcv_daily``."""
    daily_prices = ohlcv.filter(
        "vs_currency = 'usd' AND metrics_interval = 'daily' AND close > 0 AND market_cap > 0"
    ).dropna(subset=["high", "low", "volume"])
    return aggregate(
        daily_prices,
        ["coin_id"],
        mean_range=f"avg({safe_divide('CAST(high AS DOUBLE) - CAST(low AS DOUBLE)', 'close')})",
        mean_turnover=f"avg({safe_divide('volume', 'market_cap')})",
    )


def fit_peer_groups(
    profiles: DataFrame, model_path: str, num_clusters: int = 4, num_runs: int = 8
) -> None:
    """Fit feature scaling and k-means, and save both to ``model_path``, which must not already exist.

    Requires at least one coin. K-means converges to a local optimum, so several initializations run in
    parallel and the one with the lowest cost is kept. Each iteration is a single aggregation over all
    coins, and the result does not depend on partitioning.
    """
    # Casting to single precision removes floating-point noise that depends on summation order.
    # Standardization would otherwise amplify that noise to unit variance for a constant feature.
    stat_exprs = (
        f"array({comma_join(f'float({stat}(float({name})))' for name in FEATURE_COLUMNS)})"
        for stat in ("avg", "std")
    )
    means, stddevs = profiles.selectExpr(*stat_exprs).first()
    points = materialize(
        profiles.selectExpr(
            "coin_id", f"{_standardize_features(means, stddevs)} AS point"
        ),
        "coin-points",
    )
    centroid_sets, costs = (
        _init_centroids(points, num_clusters, num_runs),
        [float("inf")] * num_runs,
    )
    for _ in range(_MAX_ITERATIONS):
        prev_costs, (centroid_sets, costs) = costs, _update_centroids(
            points, centroid_sets
        )
        if all(
            cost >= (1 - _CONVERGENCE_TOLERANCE) * prev
            for cost, prev in zip(costs, prev_costs, strict=True)
        ):
            break
    model = (means, stddevs, sorted(centroid_sets[costs.index(min(costs))]))
    schema = (
        "means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>, centres ARRAY<ARRAY<DOUBLE>>"
    )
    local_frame(profiles.sparkSession, [model], schema).write.parquet(model_path)


def assign_peer_groups(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add each coin's ``cluster`` using a saved model, including coins not seen during training."""
    means, stddevs, centroids = profiles.sparkSession.read.parquet(model_path).first()
    points = profiles.selectExpr(
        "*", f"{_standardize_features(means, stddevs)} AS point"
    )
    return _assign_nearest_centroid(points, [centroids]).select(
        *profiles.columns, "cluster"
    )


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float | None]
) -> str:
    feature_stats = zip(FEATURE_COLUMNS, means, stddevs, strict=True)
    scaled_exprs = (
        f"(float({name}) - {literal(mean)}) / {literal(std or 1.0)}"
        for name, mean, std in feature_stats
    )
    return f"array({comma_join(scaled_exprs)})"


def _assign_nearest_centroid(
    points: DataFrame, centroid_sets: Sequence[Centroids]
) -> DataFrame:
    """Return one row per point and run (``attempt``), with the nearest ``cluster`` and squared ``distance``."""
    distance_expr = "aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, part) -> sum + part)"
    candidate_expr = (
        f"struct({distance_expr} AS distance, n AS cluster, start AS attempt)"
    )
    nearest_expr = f"array_min(transform(centres, (centre, n) -> {candidate_expr}))"
    centroids_expr = f"array({comma_join(f'array({comma_join(map(array_of, centroids))})' for centroids in centroid_sets)})"
    return points.selectExpr(
        "*", f"inline(transform({centroids_expr}, (centres, start) -> {nearest_expr}))"
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[Centroids]:
    """Initialize centroids with k-means++, using a hash of the coin ID to sample in proportion to squared distance."""
    centroid_sets = [[] for _ in range(num_runs)]
    candidates = points.selectExpr(
        "*", "1D AS distance", f"explode(sequence(0, {num_runs - 1})) AS attempt"
    )
    for cluster in range(num_clusters):
        uniform_expr = (
            f"(pmod(xxhash64(coin_id, attempt, {cluster}), {2**40}) + 0.5D) / {2**40}"
        )
        sampled = aggregate(
            candidates,
            ["attempt"],
            point=f"max_by(point, (-distance / ln({uniform_expr}), coin_id))",
        )
        for run, point in sampled.collect():
            centroid_sets[run].append(point)
        candidates = _assign_nearest_centroid(points, centroid_sets)
    return centroid_sets


def _update_centroids(
    points: DataFrame, centroid_sets: Sequence[Centroids]
) -> tuple[list[Centroids], list[float]]:
    """Return the centroids recomputed as cluster means, and each run's cost before the update."""
    mean_expr = f"array({comma_join(f'round(avg(point[{i}]), 9)' for i in range(len(FEATURE_COLUMNS)))})"
    assignments = _assign_nearest_centroid(points, centroid_sets)
    cluster_stats = aggregate(
        assignments, ["attempt", "cluster"], mean=mean_expr, cost="float(sum(distance))"
    )
    updated_sets = [list(centroids) for centroids in centroid_sets]
    costs = [0.0] * len(centroid_sets)
    for run, cluster, mean, cost in sorted(cluster_stats.collect()):
        updated_sets[run][cluster] = mean
        costs[run] += cost
    return updated_sets, costs
