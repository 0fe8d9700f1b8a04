"""Record history, undone loads and the circuits log against plain Python over the smallest tables."""

import datetime as dt

from snapsync.queries import circuits, students
from snapsync.queries.common import VALUES

FAULTY_DAY = dt.date(2024, 3, 20)


def _lines(spark, tables_dir):
    """The typed lines with an id, day by day."""
    rows = students.typed_student_days(spark, tables_dir).where("id is not null").collect()
    return sorted(rows, key=lambda r: (r.file_day, r.id))


def test_record_history(spark, small_dir):
    versions = {}
    for line in _lines(spark, small_dir):
        own, values = versions.setdefault(line.id, []), tuple(line[c] for c in VALUES)
        if not own or own[-1][0] != values:
            own.append((values, line.file_day))
    wanted = {
        (key, n, *values, start, own[n][1] if n < len(own) else None, n == len(own))
        for key, own in versions.items()
        for n, (values, start) in enumerate(own, 1)
    }
    found = [tuple(r) for r in students.student_record_history(spark, small_dir).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_undone_load(spark, small_dir):
    """The target is what the other days alone give, each change with the time of the load that brought it.

    Only later loads set the time of the last change; the first one leaves it empty.
    """
    target, first_load = {}, None
    for line in _lines(spark, small_dir):
        if line.file_day == FAULTY_DAY:
            continue
        values, loaded = tuple(line[c] for c in VALUES), line.file_day + dt.timedelta(days=1)
        first_load = first_load or loaded
        created, updated, old = target.get(line.id, (loaded, None, None))
        if old != values and loaded != first_load:
            updated = loaded
        target[line.id] = (created, updated, values)
    found = students.undo_student_load(spark, small_dir).where("id is not null").selectExpr(
        "*", "cast(created_date as date) as created_day", "cast(updated_date as date) as updated_day"
    )
    rows = found.collect()
    assert {r.id: (r.created_day, r.updated_day, tuple(r[c] for c in VALUES)) for r in rows} == target
    assert len(rows) == len(target)


def test_circuits_log(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/circuits.parquet").collect()
    on_globe = lambda value, most: value is not None and -most <= value <= most
    good = sum(r.circuit_id is not None and on_globe(r.lat, 90) and on_globe(r.lng, 180) for r in lines)
    found = circuits.circuits_ingest_run_log(spark, small_dir).orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_read, r.n_written, r.n_quarantined) for r in found] == [
        (n, len(lines), good, len(lines) - good) for n in (1, 2)
    ]
