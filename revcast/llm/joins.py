"""Joins whose keys may hold a large part of all rows, and names for columns that a join adds for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_SHARE = 1000


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str = "count") -> DataFrame:
    """The rows with the columns that ``counted`` has for their ``key``; rows of other keys are left out.

    ``counted`` has one row per key, with the number of ``rows`` that hold it in ``count``. Fewer than ``FREQUENT_SHARE`` keys can
    hold more than that part of the rows. Those are sent to every task, so that no task gets all rows of one of
    them; the others are joined by a shuffle. Both tables are read more than once and should be stored.
    """
    total = counted.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT_SHARE > total
    few = F.broadcast(counted.where(frequent))
    others = rows.join(few.select(key), key, "left_anti").join(counted.where(~frequent), key)
    return rows.join(few, key).unionByName(others)


def free_names(table: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    free = []
    for name in names:
        while name in taken:
            name += "_"
        free.append(name)
    return free
