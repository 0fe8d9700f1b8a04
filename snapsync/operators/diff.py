"""Row differences between a snapshot and a table.

``subtract`` is SQL ``EXCEPT DISTINCT``: NULLs compare equal, duplicates
collapse, and columns are matched by position.  Catalyst rewrites it into a
null-safe left anti join followed by a distinct aggregate, which shuffles both
sides once on the hash of all compared columns.  Hashing on every column
(rather than on the key) keeps a hot key or a flood of NULL keys spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def diff_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source rows absent from the target, comparing all source columns.

    The target is projected onto the source's columns by name first, so the
    positional comparison of ``subtract`` cannot pair up the wrong columns.
    """
    return source.subtract(target.select(*source.columns))


def diff_columns(source: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct source rows absent from the target, comparing only ``cols``.

    Load and audit stamps are left out of ``cols``, so a reload that only
    changes them does not count as a change.
    """
    return source.select(*cols).subtract(target.select(*cols))


def diff_against_missing(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """``diff_rows`` where a missing previous table counts as empty: the distinct source."""
    if target is None:
        return source.distinct()
    return diff_rows(source, target)


def count_changes(changes: DataFrame) -> int:
    """Number of change rows; zero means the write can be skipped.

    Counting the persisted difference gives the guard and the log figure in
    one pass, where ``isEmpty()`` followed by a count would compute it twice.
    """
    return changes.count()
