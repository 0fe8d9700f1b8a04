"""Reruns, second deliveries, drops and growing targets, on small rows made up for these tests."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from snapsync.plans.reports import late_files
from snapsync.plans.sync import SyncRules, SyncTarget, adopt_table, current_target, drop_target, replay, sync_run
from snapsync.sinks.tables import append_new_days, append_run_output
from snapsync.state.archive import AsOfError, batch_as_of, batch_validity, batches_as_of
from snapsync.state.loadlog import read_log, table_log

DAYS = [date(2024, 3, d) for d in (4, 5, 6)]


def at(day, hours=30):
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(hours=hours)


def open_target(tmp_path, **kw):
    return SyncTarget(root=f"{tmp_path}/t", log_path=f"{tmp_path}/log", table_name="t", **kw)


def test_day_without_usable_lines_is_logged(spark, tmp_path):
    rows = spark.createDataFrame([(DAYS[0], 1, "a"), (DAYS[2], 1, "b")], "file_day date, id long, v string")
    target = open_target(tmp_path)
    replay(spark, rows, target, SyncRules(compare=("id", "v")), at, days=DAYS)
    assert {r.file_day: r.operation for r in table_log(spark, target.log_path, "t").collect()} == dict(zip(DAYS, ("write", "noop", "merge")))


def test_replay_after_drop_loads_again(spark, tmp_path):
    rows = spark.createDataFrame([(DAYS[0], 1, "a"), (DAYS[1], 2, "b")], "file_day date, id long, v string")
    target, rules = open_target(tmp_path), SyncRules(compare=("id", "v"))
    replay(spark, rows, target, rules, at)
    drop_target(spark, target, at(DAYS[2]))
    with pytest.raises(AsOfError):
        batch_as_of(spark, target.log_path, "t", at(DAYS[2], 40))
    replay(spark, rows, target, rules, lambda d: at(d, 300))
    assert {r.id for r in current_target(spark, target).collect()} == {1, 2}
    with pytest.raises(AsOfError):
        batch_as_of(spark, target.log_path, "t", at(DAYS[0]))


@pytest.mark.parametrize("strategy", ["diff_then_upsert", "one_pass"])
def test_repeated_target_keys_and_repeated_lines(spark, tmp_path, strategy):
    target = open_target(tmp_path)
    rules = SyncRules(mode="whole_rows", strategy=strategy)
    adopt_table(spark, spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "id long, v string"), target, at(DAYS[0]))
    same = spark.createDataFrame([(1, "a"), (1, "a"), (None, "n")], "id long, v string")
    assert sync_run(spark, same, target, rules, at(DAYS[1])).operation == "noop"
    new = spark.createDataFrame([(1, "z"), (3, "d"), (3, "d")], "id long, v string")
    entry = sync_run(spark, new, target, rules, at(DAYS[2]))
    assert (entry.n_updated, entry.n_inserted, entry.n_rows) == (2, 1, 5)
    assert sorted(map(str, (r.v for r in current_target(spark, target).collect()))) == ["c", "d", "n", "z", "z"]


@pytest.mark.parametrize("strategy", ["diff_then_upsert", "one_pass"])
@pytest.mark.parametrize("publish_mode", ["copy", "pointer"])
def test_new_source_column_reaches_the_target(spark, tmp_path, strategy, publish_mode):
    name = f"grown_{strategy}_{publish_mode}"
    target = open_target(tmp_path, publish_as=name, publish_mode=publish_mode)
    rules = SyncRules(compare=("id", "v", "campus"), strategy=strategy)
    sync_run(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), target, rules, at(DAYS[0]))
    sync_run(spark, spark.createDataFrame([(1, "a", "north")], "id long, v string, campus string"), target, rules, at(DAYS[1]))
    for table in (current_target(spark, target), spark.table(name)):
        assert {r.id: r.campus for r in table.collect()} == {1: "north", 2: None}
    spark.sql(f"DROP TABLE {name}")


def test_late_files(spark):
    rows = [(DAYS[0], at(DAYS[0])), (DAYS[1], at(DAYS[2], 40)), (DAYS[2], at(DAYS[2]))]
    found = late_files(spark.createDataFrame(rows, "file_day date, landed_at timestamp")).collect()
    assert [(r.file_day, r.overtaken_by) for r in found] == [(DAYS[1], 1)]


def test_repeated_run_replaces_its_own_output(spark, tmp_path):
    out = str(tmp_path / "changes")
    rows = lambda run, *ids: spark.createDataFrame([(i, run) for i in ids], "id long, batch_id int")
    for run in (rows(1, 1, 2), rows(2, 3), rows(2, 3, 4)):
        append_run_output(run, out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("batch_id", "id").collect()) == [(1, 1), (1, 2), (2, 3), (2, 4)]


def test_repeated_append_of_days(spark, tmp_path):
    rows = spark.createDataFrame([(DAYS[0], 1, "a"), (DAYS[1], 2, None), (DAYS[2], 3, "a")], "file_day date, id long, part string")
    table, path = "repeated_append_of_days", f"{tmp_path}/days"
    assert append_new_days(rows, table, path, ["part"], DAYS[:2]) == DAYS[:2]
    assert append_new_days(rows, table, path, ["part"], DAYS) == DAYS[2:]
    assert append_new_days(rows, table, path, ["part"], DAYS) == []
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 2, 3]


def test_batches_at_many_times(spark, tmp_path):
    """Every time gets the batch that a single read gets; a drop hides what came before it."""
    target, rules, log = open_target(tmp_path), SyncRules(compare=("id", "v")), f"{tmp_path}/log"
    rows = spark.createDataFrame([(DAYS[0], 1, "a"), (DAYS[1], 1, "b"), (DAYS[2], 2, "c")], "file_day date, id long, v string")
    replay(spark, rows, target, rules, at)
    times = [at(DAYS[0], h) for h in (0, 30, 31, 54, 77, 78, 200)]

    def found():
        asked = spark.createDataFrame([(t,) for t in times], "as_of timestamp").withColumn("n", F.unix_micros("as_of"))
        got = batches_as_of(read_log(spark, log), asked).select(F.unix_micros("as_of"), "batch_id").collect()
        return dict(map(tuple, got))

    def single():
        out = {}
        for t in times:
            try:
                out[round(t.timestamp()) * 1_000_000] = batch_as_of(spark, log, "t", t)
            except AsOfError:
                pass
        return out

    assert found() == single() and len(found()) == 6
    needed = lambda since: [r.needed for r in batch_validity(read_log(spark, log), since).orderBy("batch_id").collect()]
    assert needed(at(DAYS[0], 0)) == [True] * 3
    assert needed(at(DAYS[1])) == [False, True, True]
    assert needed(at(DAYS[2], 300)) == [False, False, True]
    drop_target(spark, target, at(DAYS[2], 40))
    assert found() == single() == {} and needed(at(DAYS[0], 0)) == [False] * 3
