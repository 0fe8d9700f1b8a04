"""New and changed rows between consecutive snapshots.

Comparing every snapshot with the one before it is a single aggregation: equal
rows (NULLs equal) come together with the numbers of the batches that hold them,
and a row is new in each batch whose predecessor is not among these.  Every row is
shuffled once, whatever the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.diff import diff_against_missing
from snapsync.sinks.tables import append_run_output


def changes_vs_previous(
    snapshots: DataFrame, order_col: str, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct rows of each snapshot absent from the snapshot numbered one lower.

    ``snapshots`` is numbered by the integer ``order_col`` (batch or run
    position, consecutive).  The lowest-numbered snapshot present is compared
    with whatever the input holds one below it (nothing, for the first).
    ``keep`` are extra columns carried along (constant within a snapshot).
    """
    held = snapshots.groupBy(*cols).agg(F.collect_set(F.struct(order_col, *keep)).alias("__held"))
    follows = lambda x: F.exists("__held", lambda y: F.coalesce(y[order_col] + 1 == x[order_col], F.lit(False)))
    new = held.select(*cols, F.explode(F.filter("__held", lambda x: ~follows(x))).alias("__new"))
    return new.select(*[F.col(f"__new.{c}").alias(c) for c in (order_col, *keep)], *cols)


def extract_changes_run(
    source: DataFrame, previous: DataFrame | None, out_path: str, batch_id: int, extra: dict | None = None
) -> int:
    """One run: append the source's new and changed rows under ``batch_id=<n>``.

    A missing previous snapshot counts as empty (the first run reports the
    distinct source).  A run with no rows writes nothing.  Returns the row count.
    """
    changes = diff_against_missing(source, previous)
    n = changes.count()
    if n:
        cols = {"batch_id": F.lit(batch_id).cast("int")}
        cols.update({k: F.lit(v) for k, v in (extra or {}).items()})
        append_run_output(changes.withColumns(cols), out_path)
    return n
