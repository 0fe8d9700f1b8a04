"""Property checks: the audited upsert agrees with a SQL MERGE, and a rerun changes nothing."""

import datetime as dt
from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapsync.operators.diff import diff_columns
from snapsync.operators.upsert import upsert_audited, without_action

RUN = dt.datetime(2024, 3, 5, 6, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id bigint, name string, amount int, created_date timestamp, updated_date timestamp"

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
names = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"]))
amounts = st.one_of(st.none(), st.integers(min_value=-2, max_value=2))
target_rows = st.lists(st.tuples(keys, names, amounts), max_size=8)
# Source: unique non-NULL keys (as typed lines are), any number of NULL keys.
source_rows = st.lists(st.tuples(keys, names, amounts), max_size=8).map(
    lambda rows: [r for i, r in enumerate(rows) if r[0] is None or r[0] not in [x[0] for x in rows[:i]]]
)


def as_rows(values):
    out = Counter()
    for r in values:
        out[tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r)] += 1
    return out


def merge_in_duckdb(target, source):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE t (id BIGINT, name VARCHAR, amount INTEGER, created_date TIMESTAMPTZ, updated_date TIMESTAMPTZ)")
    con.execute("CREATE TABLE s (id BIGINT, name VARCHAR, amount INTEGER)")
    for r in target:
        con.execute("INSERT INTO t VALUES (?, ?, ?, ?, NULL)", [*r, OLD])
    for r in source:
        con.execute("INSERT INTO s VALUES (?, ?, ?)", list(r))
    con.execute(
        """
        MERGE INTO t USING (SELECT * FROM s EXCEPT SELECT id, name, amount FROM t) AS c ON t.id = c.id
        WHEN MATCHED THEN UPDATE SET name = c.name, amount = c.amount, updated_date = $ts
        WHEN NOT MATCHED THEN INSERT VALUES (c.id, c.name, c.amount, $ts, $ts)
        """,
        {"ts": RUN},
    )
    return as_rows(con.execute("SELECT * FROM t").fetchall())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, source=source_rows)
def test_audited_step_matches_merge_and_is_idempotent(spark, target, source):
    t = spark.createDataFrame([(*r, OLD, None) for r in target], SCHEMA)
    s = spark.createDataFrame(source, "id bigint, name string, amount int")
    cols = ["id", "name", "amount"]
    changes = diff_columns(s, t, cols)
    out = without_action(upsert_audited(t, changes, ["id"], ["name", "amount"], RUN))
    assert as_rows(out.collect()) == merge_in_duckdb(target, source)
    assert diff_columns(s, out, cols).count() == 0
    created = Counter(r.created_date for r in out.where(F.col("created_date") == F.lit(OLD)).collect())
    assert sum(created.values()) == len(target)
