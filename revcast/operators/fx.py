"""Exchange rates: daily highest quote, a carried-forward daily grid, and conversion.

The grid is bounded by currencies times calendar days (a few thousand rows
per currency), whatever the size of the facts it converts, so conversion
joins broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import as_col, day_spine, lit_date, month_start


def daily_rates(fx: DataFrame, as_of: dt.date) -> DataFrame:
    """Highest quote per day and currency up to ``as_of``; null when every quote of the day is null."""
    return (
        fx.filter(F.col("Date") <= lit_date(as_of))
        .groupBy("Date", "Currency_Code")
        .agg(F.max("GBP_Conversion").alias("GBP_Conversion"))
    )


def fill_rates(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily grid per quoted currency from ``start`` to ``end``, carrying the last quote forward.

    Quotes before ``start`` seed the grid; days before the first quote stay
    null (no back-fill).
    """
    quotes = daily.filter(F.col("GBP_Conversion").isNotNull()).select(
        "Currency_Code", "Date", "GBP_Conversion", F.lit(0).alias("_grid")
    )
    currencies = quotes.select("Currency_Code").distinct()
    grid = currencies.select(
        "Currency_Code",
        F.explode(day_spine(lit_date(start), lit_date(end))).alias("Date"),
        F.lit(None).cast("double").alias("GBP_Conversion"),
        F.lit(1).alias("_grid"),
    )
    w = (
        Window.partitionBy("Currency_Code")
        .orderBy("Date", "_grid")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        quotes.filter(F.col("Date") <= lit_date(end))
        .unionByName(grid)
        .withColumn("_carried", F.last("GBP_Conversion", ignorenulls=True).over(w))
        .filter(F.col("_grid") == 1)
        .select("Date", "Currency_Code", F.col("_carried").alias("GBP_Conversion"))
    )


def month_start_rates(grid: DataFrame) -> DataFrame:
    """The grid's rows on first days of months: the rate in force when a month starts."""
    return grid.filter(F.col("Date") == month_start(F.col("Date")))


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    date_col: str,
    currency,
    amount: str,
    out: str,
    default: float | None = None,
    rate_col: str | None = None,
) -> DataFrame:
    """Adds ``out`` = ``amount`` times the rate of ``currency`` on ``date_col``.

    ``default`` replaces a missing rate (1 for cohort revenue; null elsewhere).
    The rate table is a grid of currencies times calendar days, bounded by
    the currency list and the calendar, never by the facts. No broadcast is
    forced: the planner broadcasts it when its measured size is under the
    broadcast threshold (AQE re-checks at run time) and shuffles otherwise.
    """
    cur = as_col(currency)
    left = df.withColumn("_fx_currency", cur).withColumn("_fx_date", F.col(date_col))
    r = rates.select(
        F.col("Currency_Code").alias("_fx_currency_r"),
        F.col("Date").alias("_fx_date_r"),
        F.col("GBP_Conversion").alias("_fx_rate"),
    )
    joined = left.join(
        r,
        (left["_fx_currency"] == r["_fx_currency_r"]) & (left["_fx_date"] == r["_fx_date_r"]),
        "left",
    )
    rate = F.col("_fx_rate") if default is None else F.coalesce(F.col("_fx_rate"), F.lit(float(default)))
    joined = joined.withColumn(out, F.col(amount) * rate)
    if rate_col:
        joined = joined.withColumn(rate_col, rate)
    return joined.drop("_fx_currency", "_fx_date", "_fx_currency_r", "_fx_date_r", "_fx_rate")
