"""Reports over a day-by-day snapshot feed.

They compare consecutive snapshots by key in one shuffle each: a day's rows
are joined to the previous day's rows on (key, day), with the previous day
shifted forward through a small file-day calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_calendar(days: DataFrame, day_col: str = "file_day") -> DataFrame:
    """(day, prev_day, next_day) for every distinct day.

    One row per day, so ordering it in a single window is cheap however
    large the feed grows.
    """
    w = Window.orderBy(day_col)
    return (
        days.select(day_col)
        .distinct()
        .select(
            day_col,
            F.lag(day_col).over(w).alias("prev_day"),
            F.lead(day_col).over(w).alias("next_day"),
        )
    )


def values_differ(cols: Sequence[str], left: str = "cur_", right: str = "prev_") -> Column:
    """True when any pair of columns differs, NULLs comparing equal."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def daily_changes(
    raw: DataFrame, typed: DataFrame, key: str, values: Sequence[str], day_col: str = "file_day"
) -> DataFrame:
    """Per day: raw lines, typed rows, and keys that are new, dropped or changed.

    New keys are in no earlier day; dropped keys were in the previous day
    but not this one; changed keys are in both with different values.  One
    window over each key's days finds all three.
    """
    files = raw.groupBy(day_col).agg(F.count(F.lit(1)).alias("n_lines"))
    calendar = files.select(day_col, "n_lines", F.row_number().over(Window.orderBy(day_col)).alias("at"))  # one row per day
    # Lines without a key have no history; their hash keeps them from meeting in one task.
    spread = F.when(F.col(key).isNull(), F.xxhash64(day_col, *values))
    w = Window.partitionBy(key, spread).orderBy("at")
    row, keyed = F.struct(*values), F.col(key).isNotNull()
    seen = typed.join(F.broadcast(calendar.select(day_col, "at")), day_col).select(
        "at",
        keyed.alias("keyed"),
        F.lag("at").over(w).alias("before"),
        F.lead("at").over(w).alias("after"),
        (~row.eqNullSafe(F.lag(row).over(w))).alias("differs"),
    )
    event = lambda at, **counts: F.struct(
        at.alias("at"), *[counts.get(n, F.lit(0)).cast("long").alias(n) for n in ("n_rows", "n_new_ids", "n_dropped_ids", "n_changed_ids")]
    )
    here = event(
        F.col("at"),
        n_rows=F.lit(1),
        n_new_ids=F.col("keyed") & F.col("before").isNull(),
        n_changed_ids=F.coalesce(F.col("keyed") & (F.col("before") == F.col("at") - 1) & F.col("differs"), F.lit(False)),
    )
    gone = F.col("keyed") & (F.coalesce("after", F.lit(0)) != F.col("at") + 1)
    events = F.when(gone, F.array(here, event(F.col("at") + 1, n_dropped_ids=F.lit(1)))).otherwise(F.array(here))
    counts = ("n_rows", "n_new_ids", "n_dropped_ids", "n_changed_ids")
    sums = seen.select(F.inline(events)).groupBy("at").agg(*[F.sum(c).alias(c) for c in counts])
    return calendar.join(sums, "at", "left").select(
        day_col, "n_lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def late_files(files: DataFrame, day_col: str = "file_day", landed_col: str = "landed_at") -> DataFrame:
    """Files that landed after a file for a later day, with how many such files overtook them.

    ``files`` has one row per file.  The earliest landing among all later days
    tells which files are late; only those are then compared with the others.
    """
    later = Window.orderBy(F.unix_date(day_col).desc()).rangeBetween(Window.unboundedPreceding, -1)
    late = files.withColumn("first_later", F.min(landed_col).over(later)).where(F.col("first_later") < F.col(landed_col))
    others = files.select(F.col(day_col).alias("o_day"), F.col(landed_col).alias("o_landed"))
    pairs = late.join(others, (F.col("o_day") > F.col(day_col)) & (F.col("o_landed") < F.col(landed_col)))
    return pairs.groupBy(*files.columns).agg(F.count(F.lit(1)).alias("overtaken_by"))


def record_history(typed: DataFrame, key: str, values: Sequence[str], day_col: str = "file_day") -> DataFrame:
    """Every version of each keyed record, with the days it was valid.

    A version starts with a key's first line and with every line that differs
    from the key's line before it; days without a line change nothing.
    """
    w = Window.partitionBy(key).orderBy(day_col)
    row = F.struct(*values)
    starts = (
        typed.where(F.col(key).isNotNull())
        .select(key, day_col, *values, F.lag(day_col).over(w).alias("before"), (~row.eqNullSafe(F.lag(row).over(w))).alias("differs"))
        .where(F.col("before").isNull() | F.col("differs"))
    )
    end = F.lead(day_col).over(w)
    return starts.select(
        key, F.row_number().over(w).alias("version_no"), *values,
        F.col(day_col).alias("valid_from"), end.alias("valid_to"), end.isNull().alias("is_current"),
    )


def field_changes(typed: DataFrame, key: str, values: Sequence[str], day_col: str = "file_day") -> DataFrame:
    """Per day and key present on that day and the day before: one row per changed column.

    Columns: day, key, column_name, old_value, new_value (values as text,
    NULL kept).  A type 1 target keeps only the newest values; this is the
    column-level record of what each load overwrote.  One join on
    (day, key) with the previous day shifted forward through the day
    calendar; a key has at most one row per day, so no group can grow.
    """
    cal = day_calendar(typed.select(day_col), day_col)
    keyed = typed.where(F.col(key).isNotNull())
    cur = keyed.select(day_col, key, *[F.col(c).alias(f"cur_{c}") for c in values])
    prev = keyed.join(cal, day_col).where(F.col("next_day").isNotNull()).select(
        F.col("next_day").alias(day_col), key, *[F.col(c).alias(f"prev_{c}") for c in values]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"prev_{c}").cast("string").alias("old_value"),
                F.col(f"cur_{c}").cast("string").alias("new_value"),
                (~F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))).alias("changed"),
            )
            for c in values
        ]
    )
    return (
        cur.join(prev, [day_col, key])
        .select(day_col, key, F.explode(F.filter(cells, lambda x: x["changed"])).alias("cell"))
        .select(day_col, key, "cell.column_name", "cell.old_value", "cell.new_value")
    )
