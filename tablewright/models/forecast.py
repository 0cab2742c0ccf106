"""Parallel forecasting of daily time series using a linear trend with multiplicative weekly seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.functions.numbers import zero_if_null, safe_divide

# With much less history than this, day-of-week effects cannot be separated from trend or noise.
_MIN_HISTORY_DAYS = 14


def forecast_weekly(
    df: DataFrame, by: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add ``history_mean`` and a non-negative ``forecast`` to time series with one row per day.

    Days with a null ``value_col`` are forecast but excluded from fitting. The shorter the history, the more the
    forecast shrinks toward the mean. Series are fitted in parallel, and each is bounded in size by its date range.
    """
    series_window = Window.partitionBy(*by)
    weekday_window = Window.partitionBy(*by, F.weekday(date_col))
    observed = column(value_col).cast("double")
    time = F.unix_date(date_col).cast("double")
    observed_time = F.when(observed.isNotNull(), time)
    mean = F.col("history_mean")
    trend = F.col("_trend")

    # Center time within each weekday so that weekly seasonality doesn't bias the slope.
    slope = zero_if_null(F.regr_slope(observed, "_centered_time").over(series_window))
    seasonal_factor = safe_divide(
        F.sum(observed).over(weekday_window),
        F.sum(F.when(observed.isNotNull(), trend)).over(weekday_window),
    )
    model_weight = 1 - F.exp(
        -((F.count(observed).over(series_window) / _MIN_HISTORY_DAYS) ** 2)
    )
    return (
        df.withColumn("history_mean", F.avg(observed).over(series_window))
        .withColumn("_centered_time", time - F.avg(observed_time).over(weekday_window))
        .withColumn(
            "_trend",
            F.greatest(
                mean + slope * (time - F.avg(observed_time).over(series_window)),
                F.lit(0.0),
            ),
        )
        .withColumn(
            "forecast",
            model_weight * trend * zero_if_null(seasonal_factor)
            + (1 - model_weight) * mean,
        )
        .drop("_centered_time", "_trend")
    )
