"""Label column functions: cadences, currencies, prices, classes and tenure."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcast import config
from revcast.functions.dates import as_col, utc_date


def map_literal(mapping: Mapping, value_type: str) -> Column:
    """A ``MapType`` literal of a Python mapping."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items).cast(f"map<string,{value_type}>")


def lookup(mapping: Mapping, value, value_type: str = "int") -> Column:
    """Value of a label in a mapping, null for unknown or null labels."""
    col = as_col(value)
    return F.when(col.isNull(), F.lit(None).cast(value_type)).otherwise(
        F.try_element_at(map_literal(mapping, value_type), col)
    )


def budget_cadence_months(label) -> Column:
    return lookup(config.BUDGET_CADENCE_MONTHS, label)


def flash_cadence_months(label) -> Column:
    return lookup(config.FLASH_CADENCE_MONTHS, label)


def currency_for(geo) -> Column:
    """Reporting currency of a geo: UK GBP, EUR EUR, US USD, otherwise null."""
    return lookup(config.GEO_CURRENCY, geo, "string")


def price_value(label) -> Column:
    """First number in a price label (``GBP11.00`` is 11.00); 0 when there is none."""
    number = F.regexp_extract(as_col(label), r"(\d+(?:\.\d+)?)", 1)
    return F.coalesce(F.nullif(number, F.lit("")).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def percent_value(text) -> Column:
    """``'12.5%'`` as 0.125; null when the text is not a number."""
    cleaned = F.regexp_replace(as_col(text).cast("string"), "%", "")
    return F.trim(cleaned).try_cast("double") / F.lit(100.0)


def classify_customer(package) -> Column:
    """Customer class from a package name, first case-insensitive match wins."""
    p = F.lower(as_col(package))
    return (
        F.when(p.contains("subscriber") | p.contains("subscription"), F.lit("Subscription"))
        .when(p.contains("donation"), F.lit("Donation"))
        .when(p.contains("other"), F.lit("Test"))
        .otherwise(F.lit("Other"))
    )


def flash_tenure(trial_end, entry_date, trial_cadence) -> Column:
    """``tenured`` once the trial has ended on the entry's date, without a trial end, or on a no-trial plan."""
    t = utc_date(trial_end)
    d = utc_date(entry_date)
    cad = as_col(trial_cadence)
    tenured = t.isNull() | (t <= d) | (cad == F.lit("No trial"))
    return F.when(F.coalesce(tenured, F.lit(False)), F.lit("tenured")).otherwise(F.lit("trialist"))


def offer_tenure(trial_end, entry_date) -> Column:
    """``trialist`` while the entry's date is before the trial end date, else ``non_trialist``."""
    t = utc_date(trial_end)
    d = as_col(entry_date)
    return F.when(t.isNotNull() & (d < t), F.lit("trialist")).otherwise(F.lit("non_trialist"))


def plan_key(columns) -> Column:
    """Comma-joined plan label, for display only; nulls are written as empty."""
    return F.concat_ws(",", *[F.coalesce(as_col(c).cast("string"), F.lit("")) for c in columns])


def split_plan_key(key, columns) -> list[Column]:
    parts = F.split(as_col(key), ",")
    return [F.nullif(parts.getItem(i), F.lit("")).alias(c) for i, c in enumerate(columns)]
