"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_KEYS = 10_000


def join_counted(rows: DataFrame, table: DataFrame, on: list[str], count: str, most_keys: int = MOST_KEYS) -> DataFrame:
    """Join every row to the one row of ``table`` that has its key; rows without one drop out.

    ``count`` is the table's column that says how many rows have the key.  At most
    ``most_keys`` keys can hold as much as that part of all rows: these travel in a
    broadcast, so only keys with few rows each are shuffled.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * most_keys >= total
    near = F.broadcast(table.where(frequent))
    far = rows.join(near.select(*on), on, "left_anti").join(table.where(~frequent), on)
    return rows.join(near, on).unionByName(far)
