"""Join helpers: null-safe equi-joins on named keys.

Group keys in these tables are often null (a null geo is its own group), so
key joins match nulls to nulls. Spark plans ``<=>`` keys as ordinary
equi-join keys, so these remain hash or sort-merge joins (or broadcast
joins when the planner or AQE finds a side small enough).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "left", null_safe: bool = True,
            broadcast: bool = False) -> DataFrame:
    """Join on equal ``keys`` (nulls equal when ``null_safe``), keeping the left key columns once."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = [
        (left[k].eqNullSafe(renamed[f"__r_{k}"]) if null_safe else left[k] == renamed[f"__r_{k}"])
        for k in keys
    ]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
