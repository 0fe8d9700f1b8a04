"""Deliveries in parts, with corrections: archive, audited target and screening against plain versions."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, rows_of_spark
from snapsync.plans.deliveries import FILE_NO, screen_files
from snapsync.plans.sync import SyncRules, SyncTarget, current_target, replace_target, replay, sync_run
from snapsync.queries import deliveries, deliveries_sql, feed
from snapsync.queries import students_sql as sql
from snapsync.state.archive import read_batch
from snapsync.state.loadlog import UNDO, table_log

COLUMNS = ["first_name", "last_name", "birth_date", "department", "salary", "campus"]
AT = datetime(2024, 3, 5, 6, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, reference",
    [
        (deliveries.archive_student_deliveries, deliveries_sql.ARCHIVE_STUDENT_DELIVERIES),
        (feed.recover_missing_ids, sql.RECOVER_MISSING_IDS),
        (feed.student_enrolment_periods, sql.STUDENT_ENROLMENT_PERIODS),
    ],
)
def test_jobs_match_reference_sql(spark, data_root, folder, job, reference):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(job(spark, tables), duck(tables), reference)


def records(con, last_landed, inclusive):
    """The final target by id from the files landed up to a time."""
    compare = "<=" if inclusive else "<"
    con.execute(
        f"CREATE OR REPLACE TEMP VIEW student_deliveries AS SELECT * FROM all_deliveries WHERE landed_at {compare} '{last_landed}'::TIMESTAMPTZ"
    )
    rows = con.execute(f"SELECT id, {', '.join(COLUMNS)} FROM ({sql.SYNC_STUDENT_DELIVERIES}) WHERE id IS NOT NULL").fetchall()
    return {r[0]: r[1:] for r in rows}


def test_corrections_match_targets_built_anew(spark, small_dir):
    con = duck(small_dir)
    con.execute(f"CREATE TEMP TABLE all_deliveries AS SELECT * FROM read_parquet('{small_dir}/student_deliveries.parquet')")
    files = con.execute("SELECT DISTINCT landed_at, file_name, file_day, part_no FROM all_deliveries ORDER BY ALL").fetchall()
    expected, seen, corrections = set(), set(), 0
    for landed_at, name, day, part in files:
        if (day, part) in seen:
            corrections += 1
            before, after = records(con, landed_at, False), records(con, landed_at, True)
            for i in before.keys() | after.keys():
                if before.get(i) != after.get(i):
                    change = "added" if i not in before else "removed" if i not in after else "changed"
                    expected.add((name, day, part, i, change, *after.get(i, before.get(i))))
        seen.add((day, part))
    report, target = deliveries.load_all_deliveries(spark, small_dir)
    got = [tuple(r) for r in report.select("file_name", "file_day", "part_no", "id", "change", *COLUMNS).collect()]
    assert len(got) == len(expected) and set(got) == expected and expected
    names = [c[0] for c in duck(small_dir).execute(sql.SYNC_STUDENT_DELIVERIES).description]
    assert_same(current_target(spark, target).select(*names), duck(small_dir), sql.SYNC_STUDENT_DELIVERIES)
    assert rows_of_spark(spark.table(target.publish_as)) == rows_of_spark(current_target(spark, target))
    assert table_log(spark, target.log_path, target.table_name).where("operation = 'correct'").count() == corrections


def test_screening(spark):
    # Made-up salaries: file 2 has all of them ten times too high, and file 3 differs a little.
    salaries = {0: {k: 100.0 for k in range(200)}, 1: {k: 110.0 for k in range(150)}, 2: {k: 1000.0 for k in range(200)}}
    salaries |= {3: {k: 120.0 for k in range(300)}, 4: {**{k: 130.0 for k in range(300)}, 5: 900.0, 6: 900.0}, 6: {1: 9.0}}
    rows = [(n, k, v) for n, file in salaries.items() for k, v in file.items()]
    found = screen_files(spark.createDataFrame(rows, f"{FILE_NO} int, key long, value double"), 7)
    accepted, expected = {}, []
    for n in range(7):
        known = [(v, accepted[k]) for k, v in salaries.get(n, {}).items() if k in accepted]
        jumped = sum(v > 2 * a or v < a / 2 for v, a in known)
        good = jumped <= 0.01 * len(known)
        expected.append((len(known), jumped, good))
        if good:
            accepted |= salaries.get(n, {})
    assert found == expected and [good for *_, good in expected] == [True, True, False, True, True, True, False]


def new_target(tmp_path, **kw):
    return SyncTarget(root=f"{tmp_path}/t", log_path=f"{tmp_path}/log", table_name="t", **kw)


@pytest.mark.parametrize("strategy", ["diff_then_upsert", "one_pass"])
def test_wider_numbers(spark, tmp_path, strategy):
    target, rules = new_target(tmp_path), SyncRules(compare=("id", "n"), strategy=strategy)
    runs = [AT + timedelta(days=d) for d in range(4)]
    sync_run(spark, spark.createDataFrame([(1, 5), (2, None)], "id long, n int"), target, rules, runs[0])
    entry = sync_run(spark, spark.createDataFrame([(2, None), (1, 5)], "id long, n long"), target, rules, runs[1])
    assert (entry.operation, entry.n_updated, entry.n_inserted, entry.n_rows) == ("merge", 0, 0, 2)
    sync_run(spark, spark.createDataFrame([(1, 5.0), (2, 0.5)], "id long, n double"), target, rules, runs[2])
    entry = sync_run(spark, spark.createDataFrame([(1, 5)], "id long, n int"), target, rules, runs[3])
    assert entry.operation == "noop"
    now = current_target(spark, target)
    assert now.schema["n"].dataType.simpleString() == "double"
    stamps = {r.id: (r.n, r.us) for r in now.select("id", "n", F.unix_seconds("updated_date").alias("us")).collect()}
    assert stamps == {1: (5.0, None), 2: (0.5, int(runs[2].timestamp()))}
    old = spark.createDataFrame([], "id long, n int").schema
    assert {tuple(r) for r in read_batch(spark, target.root, 1, old).collect()} == {(1, 5), (2, None)}


def test_unchanged_snapshot_does_not_read_the_target(spark, tmp_path):
    target, rules = new_target(tmp_path), SyncRules(compare=("id", "v"), strategy="one_pass")
    snapshot = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, v string")
    first = sync_run(spark, snapshot, target, rules, AT)
    hidden = SyncTarget(root=f"{tmp_path}/nowhere", log_path=target.log_path, table_name="t")
    again = sync_run(spark, snapshot.orderBy(F.desc("id")), hidden, rules, AT + timedelta(days=1))
    assert (again.operation, again.batch_id, again.n_rows, again.n_source) == ("noop", first.batch_id, 3, 3)
    replace_target(spark, spark.createDataFrame([(1, "z")], "id long, v string"), target, AT + timedelta(days=2), "repair")
    assert sync_run(spark, snapshot, target, SyncRules(mode="columns", compare=("id", "v")), AT + timedelta(days=3)).operation == "merge"


def test_undone_day_can_be_loaded_again(spark, tmp_path):
    days = [date(2024, 3, 4), date(2024, 3, 5)]
    rows = spark.createDataFrame([(days[0], 1, "a"), (days[1], 1, "faulty")], "file_day date, id long, v string")
    target, rules = new_target(tmp_path), SyncRules(mode="columns", compare=("id", "v"))
    run_ts = lambda day: AT + (day - days[0])
    replay(spark, rows, target, rules, run_ts)
    undone = spark.createDataFrame([(1, "a")], "id long, v string")
    replace_target(spark, undone, target, AT + timedelta(days=2), UNDO, file_day=days[1])
    right = rows.withColumn("v", F.regexp_replace("v", "faulty", "right"))
    assert [e.file_day for e in replay(spark, right, target, rules, run_ts)] == [days[1]]
    assert [tuple(r) for r in current_target(spark, target).collect()] == [(1, "right")]
