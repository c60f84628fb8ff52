"""Forecasts of each coin's next daily price range, for use in risk limits.

Volatility clusters in time, so trailing averages over several horizons predict the next range well
(Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility", 2009). The regression is fitted
in log space, which keeps predictions positive, dampens outliers, and targets the median, which
minimises the absolute error.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from marketlake.functions.numbers import safe_divide
from marketlake.functions.sql import literal
from marketlake.functions.times import parse_instant
from marketlake.models.marts import COIN_DAY_KEYS
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize
from marketlake.storage import local_frame

# Lookback window sizes, in rows, for the trailing-average features.
HORIZONS = (1, 5, 22)
# Prior coefficient for each horizon; the prior intercept is zero.
PRIOR_WEIGHTS = (0.2, 0.3, 0.5)

# Added to ranges to avoid ln(0) on days with no price movement.
_RANGE_FLOOR = 1e-4
_FEATURE_COLUMNS = [f"past_{horizon}" for horizon in HORIZONS]


@dataclass(frozen=True)
class ForecastResult:
    """Held-out predictions, with the mean absolute error of the model and of a training-mean baseline."""

    predictions: DataFrame
    errors: DataFrame


def build_range_features(daily_prices: DataFrame) -> DataFrame:
    """Compute each day's ``actual_range``, with features derived only from earlier days."""
    window_spec = "PARTITION BY coin_id, vs_currency ORDER BY observed_at"
    ranges = daily_prices.filter("close > 0 AND high >= low").selectExpr(
        *COIN_DAY_KEYS,
        f"{safe_divide('CAST(high AS DOUBLE) - CAST(low AS DOUBLE)', 'close')} AS actual_range",
    )
    feature_exprs = (
        f"avg(label) OVER ({window_spec} ROWS BETWEEN {horizon} PRECEDING AND 1 PRECEDING) AS {name}"
        for horizon, name in zip(HORIZONS, _FEATURE_COLUMNS, strict=True)
    )
    return ranges.selectExpr(
        "*", f"ln(actual_range + {_RANGE_FLOOR}) AS label"
    ).selectExpr(
        "*",
        *feature_exprs,
        f"lag(observed_at) OVER ({window_spec}) + INTERVAL 1 DAY <=> observed_at AS follows",
    )


def train_range_model(features: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist.

    The prior is added to the training data as one pseudo-observation per coefficient. Its influence
    shrinks as real observations accumulate; with none, the model equals the prior.
    """
    prior_features = [
        [float(i == axis) for i in range(len(HORIZONS))]
        for axis in range(-1, len(HORIZONS))
    ]
    schema = ", ".join(f"{name} DOUBLE" for name in (*_FEATURE_COLUMNS, "label"))
    prior_rows = [
        (*vector, label)
        for vector, label in zip(prior_features, (0.0, *PRIOR_WEIGHTS), strict=True)
    ]
    prior = local_frame(features.sparkSession, prior_rows, schema)
    training_data = features.select(prior.columns).union(prior)
    LinearRegression(solver="normal", regParam=1e-9).fit(
        _assemble_features(training_data)
    ).save(model_path)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_range`` using a saved model."""
    scored = LinearRegressionModel.load(model_path).transform(
        _assemble_features(features)
    )
    # Round to ten decimal places to remove floating-point noise that depends on summation order.
    prediction_expr = (
        f"round(greatest(exp(prediction) - {_RANGE_FLOOR}, 0D), 10) AS predicted_range"
    )
    return scored.selectExpr(*COIN_DAY_KEYS, "actual_range", prediction_expr)


def forecast_ranges(
    daily_prices: DataFrame, split_time: str | datetime, model_path: str
) -> ForecastResult:
    """Train on the days before ``split_time`` and predict each remaining day that has data for the previous day."""
    is_train = f"observed_at < {literal(parse_instant(split_time))}"
    features = materialize(build_range_features(daily_prices), "range-features")
    train_range_model(features.filter(f"follows AND {is_train}"), model_path)
    predictions = predict(features.filter(f"follows AND NOT {is_train}"), model_path)
    baseline = features.filter(is_train).selectExpr("avg(actual_range)").scalar()
    errors = aggregate(
        predictions.withColumn("baseline", baseline),
        [],
        prediction_count="count(*)",
        model_error="avg(abs(predicted_range - actual_range))",
        baseline_error="avg(abs(baseline - actual_range))",
    )
    return ForecastResult(predictions, errors)


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
        features
    )
