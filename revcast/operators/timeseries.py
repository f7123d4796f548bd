"""Monthly series operators: gap filling, fed-back moving averages, daily spreading, trailing sums.

A fed-back forecast (each new value depends on the rounded previous ones)
has no window-function form. Each series is reduced to one row holding its
last few values (bounded by the averaging window, not by the data), and a
higher-order ``aggregate`` fold appends the forecast values; ``posexplode``
turns the array back into rows. The series themselves are spread over the
cluster by their keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import day_spine, days_in_month, lit_date, month_spine
from revcast.functions.numeric import half_even_ratio_sql


def densify_months(
    df: DataFrame,
    keys,
    month: str,
    measures,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Sums measures per group and month, adding zero rows for missing months.

    Bounds are fixed when ``start``/``end`` are given, otherwise each group's
    own first and last month. Rows outside fixed bounds are dropped. Null
    keys form their own groups.
    """
    keys = list(keys)
    measures = list(measures)
    types = {m: df.schema[m].dataType for m in measures}
    data = df.select(*keys, month, *measures)
    if start:
        data = data.filter(F.col(month) >= lit_date(start))
    if end:
        data = data.filter(F.col(month) <= lit_date(end))
    bounds = df.groupBy(*keys).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    lo = lit_date(start) if start else F.col("_lo")
    hi = lit_date(end) if end else F.col("_hi")
    spine = bounds.select(
        *keys,
        F.explode(month_spine(lo, hi)).alias(month),
        *[F.lit(None).cast(types[m]).alias(m) for m in measures],
    )
    return (
        data.unionByName(spine)
        .groupBy(*keys, month)
        .agg(*[F.coalesce(F.sum(m), F.lit(0).cast(types[m])).alias(m) for m in measures])
    )


def fill_months(monthly: DataFrame, keys, month: str, measures, end: dt.date | None = None) -> DataFrame:
    """Adds zero rows for the months missing between a group's first month and ``end`` (its own last month if unset).

    ``monthly`` has one row per group and month. Each row also makes the empty months up to the next one, so the rows
    behind it are computed once.
    """
    until = F.add_months(F.lead(month).over(Window.partitionBy(*keys).orderBy(month)), -1)
    last = F.coalesce("_until", lit_date(end) if end else F.col(month))
    filled = monthly.withColumn("_until", until).select(
        *keys, *measures, F.posexplode(month_spine(F.col(month), last)).alias("_after", "_month")
    )
    return filled.select(
        *keys,
        F.col("_month").alias(month),
        *[F.when(F.col("_after") == 0, F.col(m)).otherwise(F.lit(0)).alias(m) for m in measures],
    )


def _last(acc: str, width: int) -> str:
    return f"slice({acc}, greatest(size({acc}) - {width - 1}, 1), {width})"


def weighted_rounded_next(acc: str, weights) -> str:
    """SQL of the next value: weighted mean of the last ``len(weights)`` values, rounded half to even.

    With k < len(weights) values, the last k weights are used and normalised
    by their own sum. Values and weights are integers, so ties are exact.
    """
    return half_even_ratio_sql(*_weighted_mean(acc, weights))


def _weighted_mean(acc: str, weights) -> tuple[str, str]:
    """SQL of the numerator and denominator of the weighted mean of the last values."""
    width = len(weights)
    w_array = "array(" + ", ".join(f"{int(w)}L" for w in weights) + ")"
    win = _last(acc, width)
    wts = f"slice({w_array}, {width} - size({win}) + 1, size({win}))"
    num = f"aggregate(zip_with({win}, {wts}, (v, w) -> v * w), 0L, (s, x) -> s + x)"
    den = f"aggregate({wts}, 0L, (s, x) -> s + x)"
    return num, den


# A season weight is a number of these steps from 0 to 1; a year has as many months as the back test looks at.
SEASON_STEPS = 10
YEAR = 12


def _season_mix(num: str, den: str, year_ago: str, season: str) -> str:
    """SQL of the mean ``num / den`` and last year's value mixed by the season weight, rounded half to even."""
    return half_even_ratio_sql(
        f"(({SEASON_STEPS} - {season}) * {num} + {season} * {year_ago} * {den})", f"({SEASON_STEPS} * {den})"
    )


def seasonal_rounded_next(acc: str, weights, season: str) -> str:
    """SQL of the next value: the weighted mean of the last ones, mixed with the value of a year before.

    ``season`` gives the latter's weight in steps. Values of less than a year count as 0 there, so their season must be 0.
    """
    year_ago = f"coalesce(get({acc}, size({acc}) - {YEAR}), 0L)"
    return _season_mix(*_weighted_mean(acc, weights), year_ago, season)


def best_season(history: str, weights) -> Column:
    """The season weight (``season``, in steps) with the least absolute ``error`` over the last year of a series.

    Every month is forecast from the true values before it. Null for series of less than two years.
    """
    num, den = _weighted_mean("before", weights)
    forecast = _season_mix("m.num", "m.den", "m.year_ago", "season")
    error = f"aggregate(tested, 0L, (total, m) -> total + abs({forecast} - m.actual))"
    return F.expr(f"""
        CASE WHEN size({history}) >= {2 * YEAR} THEN transform(
          array(transform(sequence(size({history}) - {YEAR}, size({history}) - 1), i -> transform(
            array(slice({history}, 1, i)),
            before -> struct({num} AS num, {den} AS den, get({history}, i - {YEAR}) AS year_ago, get({history}, i) AS actual)
          )[0])),
          tested -> array_min(transform(sequence(0, {SEASON_STEPS}), season -> struct({error} AS error, season AS season)))
        )[0] END
    """)


def mean_rounded_next(acc: str, width: int) -> str:
    """SQL of the next value: mean of the last ``width`` integers, rounded half to even."""
    return weighted_rounded_next(acc, [1] * width)


def mean_next(acc: str, width: int) -> str:
    """SQL of the next value: unrounded mean of the last ``width`` values (fewer if shorter)."""
    win = _last(acc, width)
    return f"(aggregate({win}, CAST(0 AS DOUBLE), (s, x) -> s + x) / size({win}))"


def fold_forecast(history: str, steps: int, next_value) -> Column:
    """``history`` followed by ``steps`` fed-back values; ``next_value(acc)`` gives each from the array so far."""
    step = next_value("acc")
    return F.expr(f"aggregate(sequence(1, {int(steps)}), {history}, (acc, i) -> concat(acc, array({step})))")


def spread_daily(df: DataFrame, month: str, value: str, day: str = "due_date", out: str = "due_users") -> DataFrame:
    """One row per day of each row's month, each carrying ``value`` divided by the month's days."""
    days = days_in_month(F.col(month))
    return (
        df.withColumn(day, F.explode(day_spine(F.col(month), F.last_day(F.col(month)))))
        .withColumn(out, F.col(value).cast("double") / days.cast("double"))
    )


def trailing_sum(df: DataFrame, keys, month: str, value: str, months: int, out: str) -> DataFrame:
    """Sum of ``value`` over the row's month and the ``months - 1`` before it (rows must be dense)."""
    index = F.year(F.col(month)) * 12 + F.month(F.col(month))
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(-(months - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))
