"""Report sinks: file-safe tables, report views and replaced report files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions.dates import lit_date
from revcast.functions.numeric import finite_or_null


def export_ready(df: DataFrame) -> DataFrame:
    """Dates and timestamps as ISO text, booleans as text, NaN and infinities as null; labels stay text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE")).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def write_report(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> DataFrame:
    """Replaces the report at ``path`` (header included for CSV) and returns a reader of it.

    ``single_file`` writes one file, for report tables whose size is bounded
    by the calendar (a month or year summary); larger views stay split.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


STANDARD_COLUMNS = (
    "package_type", "term_cadence", "trial_price", "term_price", "geo", "signup_cohort", "trial_duration", "calendar_month",
    "month_index", "predicted_active_users", "predicted_amortised_revenue", "converted_predicted_amortised_revenue",
)
BASE_COLUMNS = (*STANDARD_COLUMNS, "payment_currency", "is_trialist", "active_users", "acquisition")


def report_view(name: str, df: DataFrame, from_month: dt.date) -> DataFrame:
    """Column set and date filter of one published view; a table that lacks one of the columns is an error.

    The standard and base views are taken from forecast cohort rows, which carry the plan's labels.
    """
    recent = F.col("calendar_month") >= lit_date(from_month)
    if name == "standard":
        return df.filter(recent).select(*STANDARD_COLUMNS)
    if name == "base":
        return df.filter(recent).select(*BASE_COLUMNS)
    if name == "acquisition":
        return df.filter(recent & (F.col("acquisition") > 0)).select(
            "package_type", "geo", "signup_cohort", "calendar_month", "acquisition"
        )
    if name == "churn":
        return df.filter(recent)
    if name in ("offers", "refunds"):
        return df
    raise ValueError(f"unknown report view: {name}")
