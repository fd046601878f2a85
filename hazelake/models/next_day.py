"""Forecast next-day PM2.5 levels and the probability of exceeding the WHO limit.

A single model is trained across all locations. Values are log-transformed because pollution varies
multiplicatively and a single spike should not dominate a day. Lag and rolling-average features
capture how quickly a location reverts from the previous day's level to its long-term mean.
"""

import datetime
import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    unix_date,
)

from hazelake.functions.air_quality import exceeds
from hazelake.lake.gold import drop_null_locations
from hazelake.lake.silver import VALUE_RANGE
from hazelake.serving.views import DAY_KEY
from hazelake.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAILING_DAYS = (1, 7, 90)

# Light L2 regularization keeps the fit stable when features are nearly collinear.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Evaluation:
    """Test set predictions, with error metrics for the model and the previous-day baseline."""

    predictions: DataFrame
    model_error: float | None
    previous_day_error: float | None


def build_next_day_examples(windows: DataFrame) -> DataFrame:
    """Build one example per location and day for which the previous day also has data.

    `actual` and `previous` are the two daily means. `features` only uses data from earlier days.
    """
    log_level = log1p("pm25_avg")
    daily_stats = (
        drop_null_locations(windows)
        .groupBy("location_id", col("event_date").alias("date"))
        .agg(
            avg("pm25_avg").alias("actual"),
            avg(log_level).alias("typical"),
            max_by(log_level, "window_start").alias("closing"),
        )
    )
    window_spec = Window.partitionBy("location_id").orderBy(unix_date("date"))

    def trailing_avg(column: str, lookback_days: int) -> Column:
        return avg(column).over(window_spec.rangeBetween(-lookback_days, -1))

    features = array(
        trailing_avg("closing", 1), *[trailing_avg("typical", n) for n in TRAILING_DAYS]
    )
    return daily_stats.select(
        "location_id",
        "date",
        "actual",
        trailing_avg("actual", 1).alias("previous"),
        features.alias("features"),
    ).filter("previous IS NOT NULL")


def forecast_levels(
    windows: DataFrame, test_from: datetime.date, model_path: str
) -> Evaluation:
    """Forecast daily means from `test_from` onward and evaluate with mean absolute error."""
    train_df, test_df = _train_test_split(windows, test_from)
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    predicted = col("previous")
    if model := _fit_and_save(estimator, train_df, log1p("actual"), model_path):
        test_df = model.transform(test_df)
        lower_bound, upper_bound = map(lit, VALUE_RANGE)
        predicted = least(greatest(expm1("prediction"), lower_bound), upper_bound)
    predictions = test_df.select(
        *DAY_KEY, "actual", "previous", predicted.alias("predicted")
    )
    errors = [
        F.abs(col(forecast_col) - col("actual"))
        for forecast_col in ("predicted", "previous")
    ]
    return _evaluate(predictions, "mean absolute error", *errors)


def forecast_exceedances(
    windows: DataFrame, test_from: datetime.date, model_path: str
) -> Evaluation:
    """Predict WHO exceedances from `test_from` onward and evaluate with mean squared error."""
    train_df, test_df = _train_test_split(windows, test_from)
    exceeded, previous_exceeded = [
        exceeds(column, "WHO").cast("int") for column in ("actual", "previous")
    ]
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4)
    probability = previous_exceeded.cast("double")
    if model := _fit_and_save(estimator, train_df, exceeded, model_path):
        test_df = model.transform(test_df)
        probability = vector_to_array(col("probability"))[1]
    predictions = test_df.select(
        *DAY_KEY,
        exceeded.alias("exceeded"),
        previous_exceeded.alias("exceeded_before"),
        probability.alias("probability"),
    )
    forecast_cols = ("probability", "exceeded_before")
    errors = [
        (col(forecast_col) - col("exceeded")) ** 2 for forecast_col in forecast_cols
    ]
    return _evaluate(predictions, "mean squared error", *errors)


def _train_test_split(
    windows: DataFrame, test_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(build_next_day_examples(windows))
    examples = examples.withColumn("features", array_to_vector(col("features")))
    is_training = col("date") < test_from
    return examples.filter(is_training), examples.filter(~is_training)


def _fit_and_save(
    estimator: Estimator, train_df: DataFrame, label: Column, path: str
) -> Model | None:
    """Fit a model, save it to `path` and return it reloaded. Return None if `train_df` is empty."""
    if train_df.isEmpty():
        log.warning("no training days, so the previous day serves as the forecast")
        return None
    model = estimator.fit(train_df.withColumn("label", label))
    model.write().overwrite().save(path)
    return type(model).load(path)


def _evaluate(
    predictions: DataFrame,
    metric_name: str,
    model_error: Column,
    baseline_error: Column,
) -> Evaluation:
    errors = predictions.agg(avg(model_error), avg(baseline_error)).first()
    log.info("%s: model %s, previous day %s", metric_name, *errors)
    return Evaluation(predictions, *errors)
