"""Edge cases of the difference, join and upsert operators on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapsync.operators import upsert as U
from snapsync.operators.columns import align_to_schema, backfill_column, init_audit_columns
from snapsync.operators.diff import diff_against_missing, diff_columns, diff_rows
from snapsync.operators.joins import join_sources, left_join_target, new_keys
from snapsync.operators.validate import LineSpec, line_issues, typed_lines
from snapsync.plans.staging import stage_by_day
from snapsync.session import new_workspace

KV = "id bigint, value string"
RUN = dt.datetime(2024, 3, 5, 6, tzinfo=dt.timezone.utc)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def srt(items):
    return sorted(items, key=repr)


def kv(spark, data):
    return spark.createDataFrame(data, KV)


def test_diff_null_equals_null(spark):
    assert diff_rows(kv(spark, [(1, None)]), kv(spark, [(1, None)])).count() == 0


def test_diff_collapses_exact_duplicates(spark):
    assert rows(diff_rows(kv(spark, [(1, "a"), (1, "a")]), kv(spark, []))) == [(1, "a")]


def test_diff_matches_columns_by_name(spark):
    swapped = spark.createDataFrame([("a", 1)], "value string, id bigint")
    assert diff_rows(kv(spark, [(1, "a")]), swapped).count() == 0


def test_diff_against_missing_is_distinct_source(spark):
    assert rows(diff_against_missing(kv(spark, [(1, "a"), (1, "a"), (2, None)]), None)) == srt([(1, "a"), (2, None)])


def test_diff_columns_ignores_stamps(spark):
    s = spark.createDataFrame([(1, "a", 5)], "id bigint, value string, stamp int")
    t = spark.createDataFrame([(1, "a", 9)], "id bigint, value string, stamp int")
    assert diff_columns(s, t, ["id", "value"]).count() == 0


def test_null_overwrites_value(spark):
    out = U.upsert_columns(kv(spark, [(1, "a")]), kv(spark, [(1, None)]), ["id"], ["value"])
    assert rows(U.without_action(out)) == [(1, None)]


def test_null_key_never_matches(spark):
    out = U.upsert_columns(kv(spark, [(None, "a")]), kv(spark, [(None, "b")]), ["id"], ["value"])
    assert rows(U.without_action(out)) == srt([(None, "a"), (None, "b")])


@pytest.mark.parametrize("small", [False, True])
def test_insert_only_and_update_only(spark, small):
    t, s = kv(spark, [(1, "a")]), kv(spark, [(1, "b"), (2, "c")])
    ins = U.without_action(U.insert_new_only(t, s, ["id"], broadcast_source=small))
    upd = U.without_action(U.update_matched_only(t, s, ["id"], ["value"], broadcast_source=small))
    assert rows(ins) == srt([(1, "a"), (2, "c")])
    assert rows(upd) == [(1, "b")]


@pytest.mark.parametrize("small", [False, True])
def test_repeated_target_keys_are_all_updated(spark, small):
    t = kv(spark, [(1, "a"), (1, "b"), (None, "z")])
    s = kv(spark, [(1, "c"), (None, "z"), (3, None)])
    out = U.upsert_all(t, s, ["id"], broadcast_source=small)
    assert rows(U.without_action(out)) == srt([(1, "c"), (1, "c"), (None, "z"), (None, "z"), (3, None)])
    actions = dict(out.groupBy(U.ACTION).count().collect())
    assert actions == {"update": 2, "keep": 1, "insert": 2}


def test_audited_upsert_stamps(spark):
    t = init_audit_columns(kv(spark, [(1, "a"), (2, "b")]), RUN - dt.timedelta(days=1))
    s = kv(spark, [(1, "x"), (3, "c")])
    out = U.without_action(U.upsert_audited(t, s, ["id"], ["value"], RUN))
    got = {r.id: r for r in out.collect()}
    assert got[1].value == "x" and got[1].created_date != got[1].updated_date
    assert got[2].updated_date is None
    assert got[3].created_date == got[3].updated_date
    created_only = U.without_action(U.upsert_audited(t, s, ["id"], ["value"], RUN, stamp_inserts_updated=False))
    assert {r.id: r.updated_date for r in created_only.collect()}[3] is None


def test_duplicate_source_keys_are_refused(spark):
    with pytest.raises(U.DuplicateKeyError):
        U.assert_unique_keys(kv(spark, [(1, "b"), (1, "c")]), ["id"])
    U.assert_unique_keys(kv(spark, [(None, "b"), (None, "c"), (1, "a")]), ["id"])


def test_joins(spark):
    s, t = kv(spark, [(1, "a"), (2, "b"), (None, "n")]), kv(spark, [(1, "x"), (1, "y")])
    paired = left_join_target(s, t, ["id"])
    assert paired.count() == 4 and "t_value" in paired.columns
    assert rows(new_keys(s, t, ["id"])) == srt([(2, "b"), (None, "n")])
    three = join_sources([kv(spark, [(1, "a")]), spark.createDataFrame([(1, 5)], "id bigint, n int")], ["id"])
    assert rows(three) == [(1, "a", 5)]


def test_backfill_only_when_missing(spark):
    df = kv(spark, [(1, "a")])
    added, changed = backfill_column(df, "updated_date", F.lit(RUN))
    assert changed and "updated_date" in added.columns
    same, changed_again = backfill_column(added, "updated_date", F.lit(None))
    assert not changed_again and same is added


def test_align_to_schema_keeps_old_columns(spark):
    old = spark.createDataFrame([], "id bigint, extra string, value string").schema
    out = align_to_schema(kv(spark, [(1, "a")]), old)
    assert out.columns == ["id", "extra", "value"] and rows(out) == [(1, None, "a")]


SPEC = LineSpec(columns=("id", "name", "amount"), key=("id",), text=("name",), ints=("amount",))


def feed(spark, data):
    # Made-up raw lines: file_day, landed_at, id, name, amount (as text).
    return spark.createDataFrame(data, "file_day date, landed_at timestamp, id bigint, name string, amount string")


def test_typed_lines_quarantine_and_dedupe(spark):
    d, t = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    raw = feed(spark, [
        (d, t, 1, " ann ", "10"), (d, t, 1, "ann", " 10\t"),   # same after typing: one line
        (d, t, 2, "bob", "5"), (d, t, 2, "bob", "6"),           # conflict: both out
        (d, t, None, "x", "1"), (d, t, None, "x", "1"),         # NULL key: kept once
        (d, t, None, "y", "n/a"),
        (d, t, 3, "\t", "\\N"),
    ])
    got = rows(typed_lines(raw, SPEC), "id", "name", "amount")
    assert got == srt([(1, "ann", 10), (None, "x", 1), (None, "y", None), (3, None, None)])
    issues = rows(line_issues(raw, SPEC), "id", "name", "amount", "issue", "n_copies")
    assert (2, "bob", "5", "conflicting_id", 1) in issues
    assert (None, "x", "1", "null_id", 2) in issues
    assert (None, "y", "n/a", "bad_amount", 1) in issues and (3, "\t", "\\N", "bad_amount", 1) in issues
    assert not [i for i in issues if i[0] == 1]


def test_line_issues_need_no_join(spark, capsys):
    """Lines find the others of their key in one shuffle of raw columns; NULL keys never conflict."""
    d, t = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    raw = feed(spark, [(d, t, 1, "a", "1"), (d, t, 1, "a", " 1"), (d, t, 1, "b", "1"), (d, t, None, "a", "1"), (d, t, None, "b", "1")])
    issues = line_issues(raw, SPEC)
    assert rows(issues, "id", "name", "amount", "issue") == srt([
        (1, "a", "1", "conflicting_id"), (1, "a", " 1", "conflicting_id"), (1, "b", "1", "conflicting_id"),
        (None, "a", "1", "null_id"), (None, "b", "1", "null_id"),
    ])
    issues.explain()
    assert "Join" not in capsys.readouterr().out


def test_staging_shuffled_rows_where_they_are(spark):
    staged = kv(spark, [(1, "a"), (2, "b"), (2, None)]).repartition(2, "id")
    got = stage_by_day(spark, staged, f"{new_workspace(spark, 'staging')}/days", "id", regroup=False)
    assert got.schema == staged.schema and rows(got) == srt([(1, "a"), (2, "b"), (2, None)])


def test_typed_lines_are_told_apart_by_key_before_file(spark, capsys):
    """Lines are put in order for the conflict check; the key comes first, as few lines share it."""
    spec = LineSpec(columns=("id", "born"), key=("id",), dates=("born",))
    raw = spark.createDataFrame([(dt.date(2024, 3, 4), 1, "\t2001-02-03 ", RUN)], "file_day date, id bigint, born string, landed_at timestamp")
    typed = typed_lines(raw, spec)
    assert [r.born for r in typed.collect()] == [dt.date(2001, 2, 3)]
    typed.explain()
    assert "SortAggregate(key=[id#" in capsys.readouterr().out


def test_typing_trims_each_value_once(spark, capsys):
    from snapsync.operators.validate import LineSpec, type_lines

    spec = LineSpec(columns=("id", "born", "pay"), key=("id",), dates=("born",), ints=("pay",))
    raw = spark.createDataFrame([(1, 1, " 3/4/2001\t", "\t7 ", 5), (1, 2, " ", "x", 5)], "file_day int, id int, born string, pay string, landed_at int")
    typed = type_lines(raw, spec)
    assert [(str(r.born), r.pay) for r in typed.orderBy("id").collect()] == [("2001-03-04", 7), ("None", None)]
    typed.explain()
    plan = capsys.readouterr().out
    assert plan.count("trim(born") == 1 and plan.count("trim(pay") == 1
