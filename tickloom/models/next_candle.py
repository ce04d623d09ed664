"""Next-candle forecasts per symbol, evaluated with a chronological train/test split."""

from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.market import is_finite_candle
from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.blocks import time_blocks
from tickloom.operators.ranking import exact_percentiles
from tickloom.operators.scans import with_trailing_windows
from tickloom.schemas import CANDLE_KEY
from tickloom.session import cached, materialize_as_parquet
from tickloom.sources.files import Folder
from tickloom.sources.logs import Journal

TRAINING_PERCENT = 80
LOOKBACK_CANDLES = 40
MAX_PAUSE_SECONDS = 10 * MINUTE
RIDGE_PENALTY = 1e-4

# Summation order varies between runs; rounding keeps floating-point noise out of forecasts.
DECIMALS = 6

_ACTIVITY_SPANS = (1, 3, 10, LOOKBACK_CANDLES)
_ACTIVITY_FEATURES = [*(f"activity_{span}" for span in _ACTIVITY_SPANS), "pause"]
_DIRECTION_FEATURES = [*_ACTIVITY_FEATURES, "last_sign", "recent_sign", "flat_share"]


class Forecast(NamedTuple):
    """Test-set predictions and scores. ``model`` is None if there was no usable training data."""

    predictions: DataFrame
    model: Model | None
    scores: dict[str, float | None]

    def save(self, folder: str) -> None:
        """Write ``<folder>/model`` and ``<folder>/scores.json``, unless they already exist."""
        output_dir = Folder(self.predictions.sparkSession, folder)
        if self.model and not output_dir.has("model"):
            with output_dir.publishing("model") as staging_path:
                self.model.save(staging_path)
        Journal(output_dir.spark, folder).note("scores", **self.scores)


def forecast_trade_count(candles: DataFrame) -> Forecast:
    """Regress the log trade count on its trailing means; the baseline repeats the last count."""
    examples = _build_examples(
        candles.where(is_finite_candle() & (F.col("trade_count") > 0))
    )
    label = F.log1p("trade_count")
    estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    model, test_df = _fit_and_predict(
        estimator, examples, label, _ACTIVITY_FEATURES, F.col("activity_1")
    )
    predictions = test_df.select(
        *CANDLE_KEY,
        F.col("trade_count").alias("actual"),
        F.col("last_count").alias("naive"),
        F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), DECIMALS).alias(
            "predicted"
        ),
    )
    errors = predictions.agg(
        *(
            F.avg((F.log1p(forecast_col) - F.log1p("actual")) ** 2).alias(metric)
            for metric, forecast_col in {
                "model_error": "predicted",
                "naive_error": "naive",
            }.items()
        )
    )
    return Forecast(predictions, model, errors.first().asDict())


def predict_direction(candles: DataFrame) -> Forecast:
    """Predict up candles with logistic regression; the baseline is the training base rate.

    Illiquid symbols often close at their open price, which is labelled as up, so recent
    activity is as predictive as recent direction.
    """
    examples = _build_examples(
        candles.where(is_finite_candle() & (F.least("open", "close") > 0))
    )
    label = F.col("is_up").cast("double")
    (up_fraction,) = examples.where("is_training").agg(F.avg(label)).first()
    base_rate = F.lit(up_fraction).cast("double")
    estimator = GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY)
    model, test_df = _fit_and_predict(
        estimator, examples, label, _DIRECTION_FEATURES, base_rate
    )
    predictions = test_df.select(
        *CANDLE_KEY,
        "is_up",
        base_rate.alias("base_rate"),
        _clip_probability(F.round("prediction", DECIMALS)).alias("p_up"),
    )

    def log_loss(probability_col: str) -> Column:
        p_up = _clip_probability(F.col(probability_col))
        return -F.avg(F.log(F.when(F.col("is_up"), p_up).otherwise(1 - p_up)))

    losses = predictions.agg(
        log_loss("p_up").alias("model_loss"),
        log_loss("base_rate").alias("base_rate_loss"),
    )
    return Forecast(predictions, model, losses.first().asDict())


def _build_examples(candles: DataFrame) -> DataFrame:
    """Return each candle's targets, lagged features and ``is_training`` flag."""
    window_starts = time_blocks(
        candles.select("window_start").distinct(), "window_start"
    )
    cutoff = exact_percentiles(
        window_starts, [], "window_start", {"cutoff": TRAINING_PERCENT}
    )
    activity = F.log1p("trade_count")
    sign = F.signum(F.col("close") - F.col("open"))

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def trailing_mean(value: Column, span: int) -> Column:
            """Average the preceding rows via cumulative sums; a sliding frame is O(span) per row."""
            cumsum, lagged_cumsum = (
                F.sum(value).over(
                    window.rowsBetween(Window.unboundedPreceding, -offset)
                )
                for offset in (1, span + 1)
            )
            row_count = F.least(F.col("position") - 1, F.lit(span))
            return F.try_divide(cumsum - F.zeroifnull(lagged_cumsum), row_count)

        gap_seconds = seconds_between(
            F.lag("window_start").over(window), "window_start"
        )
        return {
            **{
                f"activity_{span}": trailing_mean(F.col("activity"), span)
                for span in _ACTIVITY_SPANS
            },
            "pause": F.log(F.least(gap_seconds, F.lit(MAX_PAUSE_SECONDS))),
            "last_sign": trailing_mean(F.col("sign"), 1),
            "recent_sign": trailing_mean(F.col("sign"), 3),
            "flat_share": trailing_mean(1 - F.abs("sign"), LOOKBACK_CANDLES),
            "last_count": F.lag("trade_count").over(window),
        }

    targets = candles.select(
        *CANDLE_KEY,
        "trade_count",
        F.zeroifnull(activity).alias("activity"),
        sign.alias("sign"),
        (sign >= 0).alias("is_up"),
    )
    blocks = time_blocks(targets, "window_start")
    examples = with_trailing_windows(
        blocks, ["symbol"], ["window_start"], LOOKBACK_CANDLES, build_features
    )
    is_training = F.col("window_start") <= cutoff.select("cutoff").scalar()
    return materialize_as_parquet(examples.withColumn("is_training", is_training))


def _fit_and_predict(
    estimator: Estimator,
    examples: DataFrame,
    label: Column,
    feature_cols: list[str],
    fallback: Column,
) -> tuple[Model | None, DataFrame]:
    """Return the fitted model and the test set with a ``prediction`` column.

    If the training labels do not vary, skip fitting and use ``fallback`` as the prediction.
    """
    with_history = examples.where(F.col("position") > 1).withColumn("label", label)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(with_history)
    train_df = assembled_df.where("is_training")
    test_df = assembled_df.where(~F.col("is_training"))
    (labels_vary,) = train_df.agg(F.min("label") < F.max("label")).first()
    if not labels_vary:
        return None, test_df.withColumn("prediction", fallback)
    with cached(train_df.select("label", "features")) as cached_train_df:
        model = estimator.fit(cached_train_df)
    return model, model.transform(test_df)


def _clip_probability(probability: Column) -> Column:
    epsilon = 10.0**-DECIMALS
    return F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
