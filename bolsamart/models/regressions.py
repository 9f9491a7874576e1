"""Linear regression models for fair price-to-book ratios and trading volume forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, exp, lag, lit, log, log1p, row_number, trunc

from bolsamart.operators.days import broadcast_daily, get_latest_day
from bolsamart.operators.least_squares import fit, prediction
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    TICKER_DAY_KEY,
    daily_fundamentals,
    daily_quotes,
    ticker_window,
)

FAIR_VALUE_FEATURES = ("roe", "cresc_rec5a", "divbrut__patrim")
# Lookback windows, in number of quotes, for comparing recent volume with the long-run mean.
VOLUME_HORIZONS = {"last_day": 1, "last_week": 5, "last_month": 20}


def estimate_fair_values(fundamentals: DataFrame, min_stocks: int = 5) -> DataFrame:
    """Compare each stock's P/B with a daily regression estimate from ROE, growth and debt."""
    stocks = materialize(
        daily_fundamentals(fundamentals, "p_vp", *FAIR_VALUE_FEATURES)
        .where("p_vp > 0 AND abs(roe) < 1 AND abs(cresc_rec5a) < 1")
        .dropna()
    )
    models = fit(
        stocks.withColumn("target", log("p_vp")), ["day"], FAIR_VALUE_FEATURES, "target"
    )
    return (
        stocks.join(
            broadcast_daily(models.where(col("observations") >= min_stocks)), "day"
        )
        .select(
            "day",
            "ticker",
            "p_vp",
            exp(prediction(FAIR_VALUE_FEATURES)).alias("fair_p_vp"),
        )
        .withColumn("relative_price", col("p_vp") / col("fair_p_vp"))
    )


def forecast_volumes(quotes: DataFrame, min_history: int = 5) -> DataFrame:
    """Forecast log volume one step ahead for the latest month, training on earlier months.

    Volume is modelled as mean-reverting: the deviation from a ticker's long-run mean is regressed
    on the deviations over the previous day, week and month. Without training data, the forecast
    falls back to the long-run mean.
    """

    def trailing_mean(start: int) -> Column:
        return avg("actual").over(ticker_window().rowsBetween(start, -1))

    features = list(VOLUME_HORIZONS)
    long_run_mean = trailing_mean(Window.unboundedPreceding)
    history = materialize(
        daily_quotes(quotes, "volume")
        .where("volume >= 0")
        .select(*TICKER_DAY_KEY, log1p("volume").alias("actual"))
        .select(
            "*",
            lag("actual").over(ticker_window()).alias("previous"),
            row_number().over(ticker_window()).alias("quote_no"),
            long_run_mean.alias("usual"),
            *(
                (trailing_mean(-days) - long_run_mean).alias(name)
                for name, days in VOLUME_HORIZONS.items()
            ),
        )
        .where(col("quote_no") > min_history)
    )
    is_test = col("day") >= trunc(lit(get_latest_day(quotes)), "month")
    train_df = history.where(~is_test).withColumn(
        "departure", col("actual") - col("usual")
    )
    model = fit(train_df, [], features, "departure").collect()[0]
    coefficients = {
        "intercept": lit(model.intercept or 0.0),
        "slopes": lit(model.slopes),
    }
    predicted = (col("usual") + prediction(features)).alias("predicted")
    test_df = history.where(is_test).withColumns(coefficients)
    return test_df.select(*TICKER_DAY_KEY, "actual", "previous", predicted)
