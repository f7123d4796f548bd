"""How far chance in the subscriptions can move the outlook of existing cohorts.

The outlook is computed again from draws of as many subscriptions as there are, with replacement. In a draw every
subscription is taken a Poisson-distributed number of times, once totals are brought to the same size, and sums of such
numbers are Poisson-distributed too. Subscriptions that the outlook cannot tell apart are therefore counted first and drawn
together: the work grows with plans and months, not with subscriptions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import lit_date, month_diff, month_start, utc_date
from revcast.functions.labels import budget_cadence_months, currency_for
from revcast.functions.numeric import safe_divide
from revcast.operators.fx import convert_currency
from revcast.operators.subscriptions import in_base, survival_observations

DRAWS = 400
DRAWS_PER_TASK = 50

_ALIKE = ["currency", "duration", "churned", "age", "trial_amount", "term_amount"]
_OUTLOOK = "draw int, ahead int, currency string, users double, revenue double, drawn double, held double"


def alike_subscriptions(subs: DataFrame, s: config.Scenario) -> DataFrame:
    """Eligible subscriptions counted in ``n`` by all that curves, cohorts and revenue take from them.

    ``age`` is the subscription's in the cut-off month, null unless it is active in the cohort base then. The amounts are
    paid per month in trial and after it.
    """
    cut, trial = lit_date(s.cutoff), F.coalesce("trial_duration_months", F.lit(0))
    stays = F.coalesce(month_start(utc_date("fixed_expiry_date")) > cut, F.lit(s.null_expiry_active))
    active = in_base() & (F.col("signup_cohort") <= cut) & stays
    amounts = {
        "trial_amount": safe_divide(F.col("trial_price_value").cast("double"), trial.cast("double")),
        "term_amount": safe_divide(
            F.col("term_price_value").cast("double"), budget_cadence_months("term_cadence").cast("double")
        ),
    }
    described = subs.withColumn("currency", F.coalesce(currency_for("geo"), F.lit(""))).withColumn(
        "age", F.when(active, month_diff(cut, "signup_cohort"))
    )
    for name, amount in amounts.items():
        described = described.withColumn(name, F.when(active, F.coalesce(amount, F.lit(0.0))))
    keys = [*config.CURVE_KEYS, "currency", "age", *amounts]
    observed = survival_observations(described, s.run_date, keys)
    return observed.groupBy(*config.CURVE_KEYS, *_ALIKE).agg(F.count("*").alias("n"))


def poisson_draws(n: np.ndarray, seed: list[int]) -> np.ndarray:
    """How often each group of ``n`` subscriptions is taken, a column per draw."""
    return np.random.default_rng(seed).poisson(n[:, None], (len(n), DRAWS_PER_TASK))


def drawn_outlooks(alike: DataFrame, months: int, draws: int = DRAWS, take: Callable = poisson_draws) -> DataFrame:
    """Users and local revenue per draw, currency and month ``ahead`` of the cut-off, in a row for each curve.

    ``drawn`` and ``held`` count the subscriptions behind a row in the draw and in the table.
    """
    curve = F.xxhash64(F.to_json(F.struct(*config.CURVE_KEYS)))
    blocks = F.explode(F.sequence(F.lit(0), F.lit((draws - 1) // DRAWS_PER_TASK)))
    parts = alike.select("trial_duration_months", *_ALIKE, "n", curve.alias("curve"), blocks.alias("block"))

    def outlook(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(_ALIKE, ignore_index=True)  # draws must not depend on the order of rows
        block = int(part["block"].iat[0])
        taken = take(part["n"].to_numpy(), [int(part["curve"].iat[0]) % 2**64, block])
        return _outlook(part, taken, months, block * DRAWS_PER_TASK)

    return parts.groupBy("curve", "block").applyInPandas(outlook, _OUTLOOK)


def _outlook(part: pd.DataFrame, taken: np.ndarray, months: int, first_draw: int) -> pd.DataFrame:
    """The outlook of one curve's subscriptions, for each column of ``taken``."""
    duration, churned = part["duration"].to_numpy(), part["churned"].to_numpy() == 1
    age = part["age"].fillna(-1).to_numpy().astype(int)
    draws = taken.shape[1]
    left = np.zeros((duration.max() + 1, draws))
    lost = np.zeros_like(left)
    np.add.at(left, duration, taken)
    np.add.at(lost, duration[churned], taken[churned])
    at_risk = left[::-1].cumsum(axis=0)[::-1]
    # Nobody is lost in months that no subscription has reached.
    kept = np.ones((max(duration.max(), age.max()) + months + 1, draws))
    kept[: len(left)] = 1 - lost / np.maximum(at_risk, 1)

    ahead = np.arange(1, months + 1)
    frames = []
    for currency, rows in part.groupby("currency").indices.items():
        users, revenue = np.zeros((months, draws)), np.zeros((months, draws))
        for reached in np.unique(age[rows][age[rows] >= 0]):
            same = rows[age[rows] == reached]
            share = np.cumprod(kept[reached + 1 : reached + 1 + months], axis=0)
            in_trial = reached + ahead < part["trial_duration_months"].iat[0]
            trial, term = (part[name].to_numpy()[same] @ taken[same] for name in ("trial_amount", "term_amount"))
            users += share * taken[same].sum(axis=0)
            revenue += share * np.where(in_trial[:, None], trial, term)
        frames.append(pd.DataFrame({
            "draw": np.tile(np.arange(draws) + first_draw, months), "ahead": np.repeat(ahead, draws), "currency": currency,
            "users": users.ravel(), "revenue": revenue.ravel(),
            "drawn": np.tile(taken[rows].sum(axis=0), months).astype(float), "held": float(part["n"].to_numpy()[rows].sum()),
        }))
    return pd.concat(frames)


def outlook_per_draw(outlooks: DataFrame, rates: DataFrame, s: config.Scenario) -> DataFrame:
    """``users`` and ``gbp`` of all cohorts per draw and month, each draw brought to the table's number of subscriptions."""
    dated = outlooks.withColumn("calendar_month", F.add_months(lit_date(s.cutoff), F.col("ahead")))
    converted = convert_currency(dated, rates, "calendar_month", "currency", "revenue", "gbp", default=1.0)
    size = safe_divide(F.sum("held"), F.sum("drawn"))
    return converted.groupBy("draw", "calendar_month").agg(
        (F.sum("users") * size).alias("users"), (F.sum("gbp") * size).alias("gbp")
    )


def monthly_range(per_draw: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """The values between which all but the lowest and highest draws of a month lie."""
    return per_draw.groupBy("calendar_month").agg(*[
        F.round(F.percentile(value, F.lit(share)), 4).alias(f"{value}_{name}")
        for value in ("users", "gbp") for name, share in (("low", low), ("high", high))
    ])
