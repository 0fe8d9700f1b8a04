"""Typing raw text lines and setting aside the ones that cannot be trusted.

A raw feed arrives as text.  ``LineSpec`` says which columns are names,
dates and whole numbers; ``type_lines`` applies the cleaning rules column by
column, and ``quarantine_conflicts`` removes every line of a key that, within
one file, says two different things about that key.

Plan shape: typing is a projection.  Keyed lines are then reduced by one
aggregation per (file, key) that keeps the smallest and the largest typed
line: when they are equal the key has exactly one distinct line, which is
the output; when they differ the key conflicts and is dropped.  Min and max
combine map-side, so a key repeated a million times leaves each task as one
partial row, and deduplication and the conflict check share a single shuffle.
Lines with a NULL key conflict with nothing; they take a plain distinct,
hashed on every column so that a flood of NULL keys still spreads out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.functions.parse import parse_flexible_date, parse_int
from snapsync.functions.text import clean_text


@dataclass(frozen=True)
class LineSpec:
    """Column roles of a raw line-oriented feed.

    ``columns`` lists the business columns in file order, ``key`` the
    business key among them.  Text columns are trimmed of spaces and tabs
    (empty becomes NULL); date columns accept YYYY-MM-DD or M/D/YYYY; integer
    columns accept optionally signed digits within int range.  ``file_col``
    names the column that tells files apart and ``landed_col`` the time the
    file arrived.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...]
    text: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    ints: tuple[str, ...] = ()
    file_col: str = "file_day"
    landed_col: str = "landed_at"
    loaded_col: str = "ingestion_date"

    @property
    def values(self) -> tuple[str, ...]:
        """Business columns other than the key."""
        return tuple(c for c in self.columns if c not in self.key)


def typed_column(spec: LineSpec, name: str, raw: Column | None = None) -> Column:
    """The typing rule of one column applied to its raw value."""
    c = F.col(name) if raw is None else raw
    return parsed_column(spec, name, clean_text(c) if name in (*spec.dates, *spec.ints, *spec.text) else c)


def parsed_column(spec: LineSpec, name: str, trimmed: Column) -> Column:
    """The typing rule of one column applied to its trimmed value."""
    if name in spec.dates:
        return parse_flexible_date(trimmed)
    return parse_int(trimmed, "int") if name in spec.ints else trimmed


def type_lines(raw: DataFrame, spec: LineSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns (same names) for every raw line, behind those of ``keep``; nothing is removed yet.

    Values are trimmed in a step of their own: parsing looks at each several times.
    """
    parsed = (*spec.dates, *spec.ints)
    trimmed = raw.withColumns({f"__trimmed_{c}": clean_text(F.col(c)) for c in parsed}) if parsed else raw
    return trimmed.select(
        *keep,
        F.col(spec.file_col),
        *[(parsed_column(spec, c, F.col(f"__trimmed_{c}")) if c in parsed else typed_column(spec, c)).alias(c) for c in spec.columns],
        F.col(spec.landed_col).alias(spec.loaded_col),
    )


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _line(spec: LineSpec, cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _extremes(typed: DataFrame, spec: LineSpec) -> DataFrame:
    """Per (file, non-NULL key): the smallest and largest typed line."""
    rest = [c for c in typed.columns if c not in (spec.file_col, *spec.key)]
    line = _line(spec, rest)
    return (
        typed.where(_not_null(spec.key))
        .groupBy(*spec.key, spec.file_col)  # rows are sorted by these: the key tells them apart faster than the file
        .agg(F.min(line).alias("__lo"), F.max(line).alias("__hi"))
    )


def conflicting_keys(typed: DataFrame, spec: LineSpec) -> DataFrame:
    """(file, key) pairs whose non-NULL key has two or more distinct typed lines in that file."""
    return (
        _extremes(typed, spec)
        .where(~F.col("__lo").eqNullSafe(F.col("__hi")))
        .select(spec.file_col, *spec.key)
    )


def quarantine_conflicts(typed: DataFrame, spec: LineSpec) -> DataFrame:
    """Distinct typed lines, minus every line of a key that conflicts within its file.

    Lines with a NULL key are kept: they conflict with nothing.
    """
    rest = [c for c in typed.columns if c not in (spec.file_col, *spec.key)]
    keyed = (
        _extremes(typed, spec)
        .where(F.col("__lo").eqNullSafe(F.col("__hi")))
        .select(spec.file_col, *spec.key, *[F.col(f"__lo.{c}").alias(c) for c in rest])
    )
    unkeyed = typed.where(~_not_null(spec.key)).distinct()
    return keyed.unionByName(unkeyed).select(*typed.columns)


def typed_lines(raw: DataFrame, spec: LineSpec) -> DataFrame:
    """Clean per-file rows ready for synchronisation.

    One row per distinct typed line per file; the load time of the file
    becomes the rows' ``loaded_col``; conflicting keys are left out.
    """
    return quarantine_conflicts(type_lines(raw, spec), spec)


def line_issues(raw: DataFrame, spec: LineSpec) -> DataFrame:
    """Every distinct raw line that is rejected or loses a value during typing.

    One row per (file, distinct raw line, issue), with ``n_copies`` = how
    often that raw line occurs in its file.  Issues: ``null_id`` (NULL key),
    ``bad_<column>`` for a non-blank date or integer value that does not type,
    and ``conflicting_id`` when the key has two or more distinct typed lines
    in the file.
    """
    lines = raw.groupBy(spec.file_col, *spec.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    typed = [typed_column(spec, c, F.col(c)).alias(f"__typed_{c}") for c in spec.columns]
    # The lines meet those of their key before they are typed, so that only raw columns are shuffled.
    keyed = lines.where(_not_null(spec.key)).repartition(spec.file_col, *spec.key).select("*", *typed)
    of_key = Window.partitionBy(spec.file_col, *spec.key)
    line = F.struct(*[F.col(f"__typed_{c}") for c in spec.values])
    conflict = ~F.min(line).over(of_key).eqNullSafe(F.max(line).over(of_key))
    unkeyed = lines.where(~_not_null(spec.key)).select("*", *typed, F.lit(False).alias("__conflict"))
    flagged = keyed.withColumn("__conflict", conflict).unionByName(unkeyed)

    checks = [F.when(~_not_null(spec.key), F.lit("null_id"))]
    for c in (*spec.dates, *spec.ints):
        lost = clean_text(F.col(c)).isNotNull() & F.col(f"__typed_{c}").isNull()
        checks.append(F.when(lost, F.lit(f"bad_{c}")))
    checks.append(F.when(F.col("__conflict"), F.lit("conflicting_id")))
    issues = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return flagged.select(
        spec.file_col, *spec.columns, F.explode(issues).alias("issue"), "n_copies"
    )
