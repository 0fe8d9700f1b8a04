"""Behaviour of the sync engine, the load log, the archive and watermarks on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsync.operators.upsert import DuplicateKeyError
from snapsync.plans.changes import changes_vs_previous
from snapsync.plans.sync import SyncRules, SyncTarget, adopt_table, current_target, drop_target, fingerprint, new_lines, replay, sync_run
from snapsync.session import new_database_name, new_workspace
from snapsync.sinks.tables import overwrite_merge_schema, provision_database
from snapsync.state.archive import AsOfError, batch_as_of
from snapsync.state.loadlog import init_log, latest_entry, loads_since, table_log
from snapsync.state.watermark import advance_watermark, get_watermark, init_state

UTC = dt.timezone.utc
ROW = "id bigint, name string, dept string"


def day(n):
    return dt.datetime(2024, 3, n, 6, tzinfo=UTC)


@pytest.fixture
def target(spark):
    ws = new_workspace(spark, "test")
    db = new_database_name("test")
    provision_database(spark, db, f"{ws}/catalog")
    t = SyncTarget(root=f"{ws}/t", log_path=f"{ws}/log", table_name="t", publish_as=f"{db}.t")
    init_log(spark, t.log_path)
    return t


AUDITED = SyncRules(mode="audited", compare=("id", "name", "dept"))


def src(spark, data):
    return spark.createDataFrame(data, ROW)


def state(spark, t):
    return sorted((tuple(r) for r in current_target(spark, t).select("id", "name", "dept").collect()), key=repr)


def test_first_load_then_noop_then_merge(spark, target):
    first = sync_run(spark, src(spark, [(1, "a", "x"), (2, "b", None)]), target, AUDITED, day(1))
    assert (first.operation, first.batch_id, first.n_rows) == ("write", 1, 2)
    again = sync_run(spark, src(spark, [(2, "b", None), (1, "a", "x")]), target, AUDITED, day(2))
    assert (again.operation, again.batch_id, again.n_inserted, again.n_updated) == ("noop", 1, 0, 0)
    merged = sync_run(spark, src(spark, [(1, "a", None), (3, "c", "y")]), target, AUDITED, day(3))
    assert (merged.operation, merged.batch_id, merged.n_inserted, merged.n_updated, merged.n_rows) == ("merge", 2, 1, 1, 3)
    assert state(spark, target) == sorted([(1, "a", None), (2, "b", None), (3, "c", "y")], key=repr)
    published = spark.table(target.publish_as)
    assert published.count() == 3 and published.columns[-2:] == ["created_date", "updated_date"]
    stamps = {r.id: r for r in current_target(spark, target).collect()}
    assert stamps[2].updated_date is None and stamps[3].created_date == stamps[3].updated_date


def test_duplicate_changed_keys_write_nothing(spark, target):
    sync_run(spark, src(spark, [(1, "a", "x")]), target, AUDITED, day(1))
    with pytest.raises(DuplicateKeyError):
        sync_run(spark, src(spark, [(1, "b", "x"), (1, "c", "x")]), target, AUDITED, day(2))
    assert latest_entry(spark, target.log_path, "t").batch_id == 1
    assert state(spark, target) == [(1, "a", "x")]


def test_empty_source_changes_nothing_but_publishes(spark, target):
    sync_run(spark, src(spark, [(1, "a", "x")]), target, AUDITED, day(1))
    entry = sync_run(spark, src(spark, []), target, AUDITED, day(2))
    assert entry.operation == "noop" and spark.table(target.publish_as).count() == 1


def test_stopped_run_is_invisible_and_redone(spark, target):
    sync_run(spark, src(spark, [(1, "a", "x")]), target, AUDITED, day(1))
    assert sync_run(spark, src(spark, [(1, "b", "x")]), target, AUDITED, day(2), stop_after_batch=True) is None
    assert latest_entry(spark, target.log_path, "t").batch_id == 1 and state(spark, target) == [(1, "a", "x")]
    redo = sync_run(spark, src(spark, [(1, "b", "x")]), target, AUDITED, day(2))
    assert redo.batch_id == 2 and state(spark, target) == [(1, "b", "x")]


def test_drop_then_reload(spark, target):
    sync_run(spark, src(spark, [(1, "a", "x"), (2, "b", "y")]), target, AUDITED, day(1))
    drop_target(spark, target, day(2))
    assert not spark.catalog.tableExists(target.publish_as)
    entry = sync_run(spark, src(spark, [(3, "c", "z")]), target, AUDITED, day(3))
    assert entry.operation == "write" and state(spark, target) == [(3, "c", "z")]


def test_partitioned_target_keeps_null_partition(spark):
    ws = new_workspace(spark, "test")
    schema = StructType.fromDDL(ROW)
    t = SyncTarget(root=f"{ws}/t", log_path=f"{ws}/log", table_name="t", partition_by=("dept",), schema=schema)
    init_log(spark, t.log_path)
    rules = SyncRules(mode="all_rows")
    sync_run(spark, src(spark, [(1, "a", None), (None, "n", "007")]), t, rules, day(1))
    sync_run(spark, src(spark, [(1, "a", "007"), (None, "n", "007")]), t, rules, day(2))
    got = current_target(spark, t)
    assert got.columns == ["id", "name", "dept"] and dict(got.dtypes)["dept"] == "string"
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(
        [(1, "a", "007"), (None, "n", "007"), (None, "n", "007")], key=repr
    )


def test_as_of_is_inclusive_and_checked(spark, target):
    for n, data in ((1, [(1, "a", "x")]), (2, [(1, "b", "x")]), (3, [(1, "c", "x")])):
        sync_run(spark, src(spark, data), target, AUDITED, day(n))
    assert batch_as_of(spark, target.log_path, "t", day(2)) == 2
    assert batch_as_of(spark, target.log_path, "t", day(2) - dt.timedelta(seconds=1)) == 1
    assert batch_as_of(spark, target.log_path, "t", day(9)) == 3
    with pytest.raises(AsOfError):
        batch_as_of(spark, target.log_path, "t", day(1) - dt.timedelta(days=1))
    since = loads_since(spark, target.log_path, "t", day(2))
    assert [r.batch_id for r in since.collect()] == [3]
    assert table_log(spark, target.log_path, "t").count() == 3


def test_watermark_advances_only_when_told(spark):
    path = f"{new_workspace(spark, 'test')}/state"
    init_state(spark, path)
    assert get_watermark(spark, path, "job") is None
    advance_watermark(spark, path, "job", day(1))
    advance_watermark(spark, path, "job", day(2))
    assert get_watermark(spark, path, "job") == day(2)


def test_publish_keeps_old_columns(spark):
    ws = new_workspace(spark, "test")
    db = new_database_name("test")
    provision_database(spark, db, f"{ws}/catalog")
    wide = spark.createDataFrame([(1, "a", "x")], "id bigint, extra string, name string")
    wide.write.format("parquet").saveAsTable(f"{db}.t")
    overwrite_merge_schema(spark, spark.createDataFrame([(2, "b", 7)], "id bigint, name string, more int"), f"{db}.t")
    out = spark.table(f"{db}.t")
    assert out.columns == ["id", "extra", "name", "more"]
    assert [tuple(r) for r in out.collect()] == [(2, None, "b", 7)]


def test_pointer_publish_rewrites_nothing(spark, target):
    from dataclasses import replace

    t = replace(target, publish_mode="pointer")
    sync_run(spark, src(spark, [(1, "a", "x")]), t, AUDITED, day(1))
    sync_run(spark, src(spark, [(1, "b", "x"), (2, "c", None)]), t, AUDITED, day(2))
    published = spark.table(t.publish_as)
    assert sorted(r.name for r in published.collect()) == ["b", "c"]
    location = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {t.publish_as}").collect() if r.col_name == "Location"][0]
    assert location.rstrip("/").endswith("batch_id=2")


def test_run_by_run_extraction_equals_one_pass(spark, small_dir):
    from snapsync.plans.changes import changes_vs_previous, extract_changes_run
    from snapsync.queries.common import BUSINESS, STUDENT_FEED, read_table, sorted_file_days, typed_day
    from snapsync.operators.validate import typed_lines

    raw = read_table(spark, small_dir, "student_days")
    typed = typed_lines(raw, STUDENT_FEED)
    days = sorted_file_days(raw)[:3]
    out = f"{new_workspace(spark, 'test')}/changes"
    previous = None
    for n, d in enumerate(days, start=1):
        source = typed_day(typed, d).select(*BUSINESS)
        extract_changes_run(source, previous, out, n)
        previous = source
    by_run = spark.read.parquet(out).select("batch_id", *BUSINESS)
    numbered = typed.where(F.col("file_day").isin(days)).withColumn(
        "batch_id", F.when(F.col("file_day") == days[0], 1).when(F.col("file_day") == days[1], 2).otherwise(3)
    )
    one_pass = changes_vs_previous(numbered, "batch_id", BUSINESS).select("batch_id", *BUSINESS)
    assert by_run.count() > 0
    assert by_run.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(by_run).count() == 0


def test_drifted_source_types_are_cast_or_fail(spark, target):
    sync_run(spark, src(spark, [(1, "a", "x")]), target, AUDITED, day(1))
    # The same row with the key read as text compares equal after the cast.
    as_text = spark.createDataFrame([("1", "a", "x")], "id string, name string, dept string")
    assert sync_run(spark, as_text, target, AUDITED, day(2)).operation == "noop"
    # A key that is not a number cannot be cast: the load fails and writes nothing.
    bad = spark.createDataFrame([("one", "a", "x")], "id string, name string, dept string")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        sync_run(spark, bad, target, AUDITED, day(3))
    assert latest_entry(spark, target.log_path, "t").operation == "noop"


def _replay_both(spark, rules_kwargs, days_of_rows):
    from dataclasses import replace

    out = []
    for strategy in ("diff_then_upsert", "one_pass"):
        ws = new_workspace(spark, "test")
        t = SyncTarget(root=f"{ws}/t", log_path=f"{ws}/log", table_name="t")
        init_log(spark, t.log_path)
        rules = SyncRules(**rules_kwargs, strategy=strategy)
        for n, rows in enumerate(days_of_rows, start=1):
            sync_run(spark, rows(spark) if callable(rows) else src(spark, rows), t, rules, day(n))
        target_rows = sorted(map(repr, current_target(spark, t).collect()))
        log_rows = sorted(map(repr, table_log(spark, t.log_path, "t").collect()))
        out.append((target_rows, log_rows))
    return out



@pytest.mark.parametrize("mode", ["audited", "created_only", "columns", "whole_rows"])
def test_one_pass_equals_diff_then_upsert(spark, mode):
    days = [
        [(1, "a", "x"), (2, "b", None), (None, "n", "z")],
        [(1, "a", None), (2, "b", None), (3, "c", "y"), (None, "n", "z"), (None, "m", None)],
        [(1, "a", None), (3, "C", "y")],
        [(1, "a", None), (3, "C", "y")],
    ]
    kwargs = {"mode": mode, "compare": None if mode == "whole_rows" else ("id", "name", "dept")}
    default, one_pass = _replay_both(spark, kwargs, days)
    assert default == one_pass


def test_one_pass_replay_of_the_feed(spark, small_dir):
    from snapsync.queries.common import BUSINESS
    from snapsync.queries.students import open_student_sync

    sync = open_student_sync(spark, small_dir, "test")
    days = sync.file_days()[:6]
    result = []
    for strategy in ("diff_then_upsert", "one_pass"):
        ws = new_workspace(spark, "test")
        t = SyncTarget(root=f"{ws}/t", log_path=f"{ws}/log", table_name="t")
        init_log(spark, t.log_path)
        rules = SyncRules(mode="audited", compare=BUSINESS, source_keys_unique=True, strategy=strategy)
        for d in days:
            sync_run(spark, sync.source_of(d), t, rules, day(d.day), file_day=d)
        result.append((sorted(map(repr, current_target(spark, t).collect())), sorted(map(repr, table_log(spark, t.log_path, "t").collect()))))
    assert result[0] == result[1]


def test_one_pass_guardrails(spark, target):
    with pytest.raises(ValueError):
        SyncRules(mode="all_rows", strategy="one_pass")
    rules = SyncRules(mode="audited", compare=("id", "name", "dept"), strategy="one_pass")
    sync_run(spark, src(spark, [(1, "a", "x")]), target, rules, day(1))
    with pytest.raises(DuplicateKeyError):
        sync_run(spark, src(spark, [(1, "b", "x"), (1, "c", "x")]), target, rules, day(2))
    assert latest_entry(spark, target.log_path, "t").batch_id == 1
    assert state(spark, target) == [(1, "a", "x")]


def test_replay_loads_only_new_lines(spark, target):
    """A replay gives the target and the log that loading each whole snapshot gives."""
    days = {
        1: [(1, "a", "x"), (2, "b", None), (None, "n", "x")],
        2: [(1, "a", "x"), (2, "b", "y"), (None, "n", "x")],
        3: [(2, "b", "y"), (3, "c", None), (None, "m", "x")],
        4: [(1, "a", "x"), (2, "b", None), (3, "c", None)],
    }
    rules = SyncRules(mode="audited", compare=("id", "name", "dept"), source_keys_unique=True, strategy="one_pass")
    rows = [(dt.date(2024, 3, n), *r) for n, lines in days.items() for r in lines]
    snapshots = spark.createDataFrame(rows, f"file_day date, {ROW}")
    new = new_lines(snapshots.where("id IS NOT NULL"), target, rules, "file_day").where("file_day > '2024-03-01'")
    assert sorted((r.file_day.day, r.id) for r in new.collect()) == [(2, 2), (3, 3), (4, 2)]

    entries = replay(spark, snapshots, target, rules, lambda d: day(d.day))
    other = SyncTarget(root=f"{target.root}_whole", log_path=f"{target.log_path}_whole", table_name="t")
    init_log(spark, other.log_path)
    whole = [sync_run(spark, src(spark, lines), other, rules, day(n)) for n, lines in days.items()]
    counts = lambda es: [(e.operation, e.batch_id, e.n_source, e.n_inserted, e.n_updated, e.n_rows) for e in es]
    assert counts(entries) == counts(whole)
    stored = lambda t: sorted(map(tuple, current_target(spark, t).collect()), key=repr)
    assert stored(target) == stored(other)


def test_replay_of_new_keys_only_brings_unseen_keys(spark, target):
    rows = [(dt.date(2024, 3, n), i, name, "x") for n, i, name in [(1, 1, "a"), (2, 1, "b"), (2, 2, "c"), (3, 2, "d"), (3, 3, "e")]]
    snapshots = spark.createDataFrame(rows, f"file_day date, {ROW}")
    rules = SyncRules(mode="new_keys")
    assert sorted(r.name for r in new_lines(snapshots, target, rules, "file_day").collect()) == ["a", "c", "e"]
    replay(spark, snapshots, target, rules, lambda d: day(d.day))
    assert state(spark, target) == [(1, "a", "x"), (2, "c", "x"), (3, "e", "x")]


def test_replay_over_an_adopted_table_with_repeated_keys(spark, target):
    """All rows of a changed key are updated; a key with one agreeing row is left as it is."""
    old = src(spark, [(1, "a", "x"), (1, "b", "x"), (2, "c", "x"), (2, "d", "x"), (None, "n", "x")])
    adopt_table(spark, old.withColumns({"created_date": F.lit(day(1)), "updated_date": F.lit(day(1))}), target, day(1))
    rows = [(dt.date(2024, 3, n), *r) for n in (2, 3) for r in [(1, "a", "x"), (2, "e" * n, "x"), (None, "n", "x")]]
    rules = SyncRules(mode="audited", compare=("id", "name", "dept"), source_keys_unique=True, strategy="one_pass")
    entries = replay(spark, spark.createDataFrame(rows, f"file_day date, {ROW}"), target, rules, lambda d: day(d.day))
    assert [(e.n_inserted, e.n_updated, e.n_rows) for e in entries] == [(0, 2, 5), (0, 2, 5)]
    assert state(spark, target) == sorted([(1, "a", "x"), (1, "b", "x"), (2, "eee", "x"), (2, "eee", "x"), (None, "n", "x")], key=repr)


def test_fingerprint_counts_repeated_lines_in_whole_numbers(spark, capsys):
    of = lambda data: (df := src(spark, data)).agg(fingerprint(df, AUDITED).alias("print"))
    once, twice = [(1, "a", None), (2, "b", "x")], [(2, "b", "x"), (3, "c", None), (3, "c", None)]
    assert of(once).first() == of(once[::-1]).first()
    assert of(twice).first() != of([twice[0], (4, "d", None), (4, "d", None)]).first()
    of(once).explain()
    assert "decimal" not in capsys.readouterr().out


def test_changes_between_snapshots_need_one_shuffle(spark, capsys):
    data = [(1, 1, "a"), (1, 2, None), (1, 2, None), (2, 1, "a"), (2, 2, "b"), (3, 2, None), (3, 1, "a"), (5, 1, "a")]
    changes = changes_vs_previous(spark.createDataFrame(data, "batch int, id bigint, name string"), "batch", ["id", "name"])
    changes.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    got = sorted(map(tuple, changes.collect()), key=repr)
    assert got == sorted([(1, 1, "a"), (1, 2, None), (2, 2, "b"), (3, 2, None), (5, 1, "a")], key=repr)


def test_whole_snapshots_replace_target_rows_by_key_only(spark, target):
    """The rows of a snapshot replace those of their keys; all others stay, and each load is counted."""
    from snapsync.plans.sync import key_overlap

    old = [(1, "a", "x"), (2, None, "b"), (3, "c", "z"), (None, "n", "x")]
    new = [(1, "a", "x"), (2, "b", None), (4, "d", "y"), (None, "n", "x"), (None, "m", "x")]
    overlap = key_overlap(src(spark, new), src(spark, old), ["id"], compare_rows=True)
    assert sorted(map(tuple, overlap.collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 1, False), (4, 1, 0, False)]

    whole = SyncRules(mode="whole_rows", source_keys_unique=True, strategy="one_pass")
    sync_run(spark, src(spark, old), target, whole, day(1))
    entry = sync_run(spark, src(spark, new), target, whole, day(2))
    assert (entry.operation, entry.n_inserted, entry.n_updated, entry.n_rows) == ("merge", 2, 1, 6)
    kept = [(1, "a", "x"), (2, "b", None), (3, "c", "z"), (4, "d", "y"), (None, "m", "x"), (None, "n", "x")]
    assert state(spark, target) == sorted(kept, key=repr)
    part = sync_run(spark, src(spark, [(3, "c", "z")]), target, whole, day(3))
    assert (part.operation, part.batch_id) == ("noop", 2)

    every = SyncRules(mode="all_rows")
    entry = sync_run(spark, src(spark, new), target, every, day(4))
    assert (entry.operation, entry.n_inserted, entry.n_updated, entry.n_rows) == ("merge", 2, 3, 8)
    assert state(spark, target) == sorted([*kept, (None, "m", "x"), (None, "n", "x")], key=repr)
    with pytest.raises(DuplicateKeyError):
        sync_run(spark, src(spark, [(1, "a", "x"), (1, "a", "x")]), target, every, day(5))


def test_whole_snapshots_overwrite_each_row_of_a_repeated_key(spark, target):
    adopt_table(spark, src(spark, [(1, "a", "x"), (1, "b", "x"), (2, "c", "x")]), target, day(1))
    entry = sync_run(spark, src(spark, [(1, "d", "y")]), target, SyncRules(mode="all_rows"), day(2))
    assert (entry.n_inserted, entry.n_updated, entry.n_rows) == (0, 2, 3)
    assert state(spark, target) == [(1, "d", "y"), (1, "d", "y"), (2, "c", "x")]


def test_replay_reads_only_a_days_own_new_lines(spark, target, monkeypatch):
    from snapsync.plans import sync

    sources, run = [], sync.sync_run
    monkeypatch.setattr(sync, "sync_run", lambda spark, source, *a, **kw: sources.append(source) or run(spark, source, *a, **kw))
    rows = [(dt.date(2024, 3, n), i, f"{n}{i}", "x") for n in (1, 2, 3) for i in (1, 2)]
    rules = SyncRules(mode="audited", compare=("id", "name", "dept"), source_keys_unique=True, strategy="one_pass")
    replay(spark, spark.createDataFrame(rows, f"file_day date, {ROW}"), target, rules, lambda d: day(d.day))
    for n, source in list(enumerate(sources, start=1))[1:]:
        assert {r[0].split("file_day=")[1][:10] for r in source.select("_metadata.file_path").distinct().collect()} == {f"2024-03-0{n}"}


@pytest.mark.parametrize("rules", [SyncRules(compare=("id", "name", "dept"), source_keys_unique=True, strategy="one_pass"), SyncRules(mode="new_keys")])
def test_few_changed_rows_make_one_file(spark, target, rules):
    """A new batch has the files of the rows it keeps and one with the changed rows, however many parts found them."""
    days = [spark.range(n * 200, n * 200 + 400).selectExpr(f"DATE'2024-03-0{n}' AS file_day", "id", f"'{n}' AS name", "'x' AS dept") for n in (1, 2, 3)]
    replay(spark, days[0].union(days[1]).union(days[2]).coalesce(1), target, rules, lambda d: day(d.day))
    files = [len(spark.read.parquet(f"{target.root}/batch_id={n}").inputFiles()) for n in (1, 2, 3)]
    assert files[0] == 1 and files[1] == 2 and files[2] <= 3
