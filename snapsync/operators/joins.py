"""Key joins between a source snapshot and a keyed table.

Keys use plain equality, so a NULL key never matches anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str], target_prefix: str = "t_"
) -> DataFrame:
    """Pair every source row with each target row of the same key, if any.

    Target columns come out renamed with ``target_prefix`` so that no output
    name is ambiguous.  A source row without a partner appears once with
    NULL target columns; one with several partners appears once per partner.
    """
    t = target.select(*[F.col(c).alias(f"{target_prefix}{c}") for c in target.columns])
    cond = None
    for k in keys:
        c = source[k] == t[f"{target_prefix}{k}"]
        cond = c if cond is None else cond & c
    return source.join(t, cond, "left")


def new_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key the target does not hold (NULL keys always qualify).

    Written as a left anti join on the target's distinct keys: Spark does not
    turn "left join, then key IS NULL" into an anti join by itself, and the
    distinct lets map-side aggregation collapse a hot key before the shuffle.
    """
    target_keys = target.select(*keys).where(_all_not_null(keys)).distinct()
    return source.join(target_keys, list(keys), "left_anti")


def join_sources(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join several sources on shared key columns."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, list(keys), "inner")
    return out


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
