"""Jobs over the daily student snapshot feed.

The feed (``student_days``) holds every line of 21 daily full-snapshot
files as landed.  The flagship job replays them, one load per file day, into
an audited target that is never deleted from: new students are inserted,
changed ones updated in place with an update stamp, and the target is
published as a catalog table after every load.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.functions.time import day_start_plus_hours
from snapsync.operators.validate import line_issues, typed_lines
from snapsync.plans.backfill import backfill_audited
from snapsync.plans.deliveries import current_lines
from snapsync.plans.reports import record_history
from snapsync.plans.staging import stage_by_day
from snapsync.plans.sync import (
    SyncRules,
    SyncTarget,
    adopt_table,
    backfill_target_column,
    current_target,
    drop_target,
    read_target,
    replace_target,
    replay,
    sync_run,
)
from snapsync.queries.common import (
    AUDITED_STUDENT,
    BUSINESS,
    DELIVERY_FEED,
    STUDENT_FEED,
    TARGET_TABLE,
    TYPED_STUDENT,
    VALUES,
    daily_run_ts,
    read_table,
    sorted_file_days,
    table_version,
)
from snapsync.session import from_micros, new_database_name, new_workspace, utc
from snapsync.sinks.tables import provision_database
from snapsync.state.archive import batch_as_of, batch_path, batch_validity
from snapsync.state.loadlog import UNDO, LogEntry, entries_by_seq, init_log, latest_entry, read_log, table_log
from snapsync.state.loadlog import load_history as history_of
from snapsync.state.loadlog import loads_since as log_since
from snapsync.state.watermark import parse_run_state

# Typed lines carry at most one row per student and day, so the sources of
# these loads never repeat a key.  A target adopted from elsewhere may repeat
# keys; the one-pass merge then updates all rows of a changed key.
AUDITED = SyncRules(mode="audited", compare=BUSINESS, source_keys_unique=True, strategy="one_pass")
CREATED_ONLY = SyncRules(mode="created_only", compare=BUSINESS, source_keys_unique=True, strategy="one_pass")


def typed_student_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily file typed and validated into clean per-day rows.

    Strings are trimmed of spaces and tabs (empty becomes NULL), birth dates
    parsed from YYYY-MM-DD or M/D/YYYY, salaries from signed digits; repeated
    lines count once, and a student whose lines disagree within one file is
    quarantined for that day.  ``ingestion_date`` is the file's landing time.
    """
    return typed_lines(read_table(spark, tables_dir, "student_days"), STUDENT_FEED)


def student_line_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line that is rejected or loses a value while being typed, with the issue."""
    return line_issues(read_table(spark, tables_dir, "student_days"), STUDENT_FEED)


@dataclass
class StudentSync:
    """A replay workspace: staged typed days, the target and its catalog database."""

    workspace: str
    database: str
    days: DataFrame
    target: SyncTarget
    rules: SyncRules
    calendar: list[date]

    def file_days(self) -> list[date]:
        """The days of all files, also of those without any usable line."""
        return self.calendar

    def source_of(self, day: date) -> DataFrame:
        return self.days.where(F.col("file_day") == F.lit(day)).drop("file_day")


def open_student_sync(
    spark: SparkSession, tables_dir: str, label: str, rules: SyncRules = AUDITED, target_schema=AUDITED_STUDENT,
    first_days: int | None = None,
) -> StudentSync:
    """Stage the typed feed (or its first days) and lay out a fresh target, log and catalog database."""
    raw = read_table(spark, tables_dir, "student_days")
    calendar = sorted_file_days(raw)[:first_days]
    if first_days is not None:
        raw = raw.where(F.col("file_day").isin(calendar))
    return stage_student_sync(spark, typed_lines(raw, STUDENT_FEED), calendar, label, rules, target_schema)


def stage_student_sync(
    spark: SparkSession, typed: DataFrame, calendar: list[date], label: str, rules: SyncRules, target_schema=AUDITED_STUDENT
) -> StudentSync:
    """Stage typed days and lay out a fresh target, log and catalog database."""
    ws = new_workspace(spark, label)
    db = new_database_name(label)
    provision_database(spark, db, f"{ws}/catalog")
    days = stage_by_day(spark, typed, f"{ws}/typed_days", regroup=False)
    target = SyncTarget(
        root=f"{ws}/{TARGET_TABLE}",
        log_path=f"{ws}/load_log",
        table_name=TARGET_TABLE,
        keys=("id",),
        publish_as=f"{db}.{TARGET_TABLE}",
        schema=target_schema,
    )
    init_log(spark, target.log_path)
    return StudentSync(ws, db, days, target, rules, calendar)


def replay_students(
    spark: SparkSession, tables_dir: str, label: str, rules: SyncRules = AUDITED, days=None, target_schema=AUDITED_STUDENT
) -> StudentSync:
    sync = open_student_sync(spark, tables_dir, label, rules, target_schema)
    replay(spark, sync.days, sync.target, sync.rules, daily_run_ts, days=sync.file_days() if days is None else days)
    return sync


def final_target(spark: SparkSession, sync: StudentSync) -> DataFrame:
    return current_target(spark, sync.target)


def sync_students_audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: replay every daily file through the audited upsert; the final target."""
    return final_target(spark, audited_replay(spark, tables_dir))


def sync_students_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log of the flagship replay: one row per load."""
    return table_log(spark, audited_replay(spark, tables_dir).target.log_path, TARGET_TABLE)


def sync_students_two_days(spark: SparkSession, tables_dir: str, n_days: int = 2) -> DataFrame:
    """The target after only the first ``n_days`` daily loads."""
    sync = open_student_sync(spark, tables_dir, "twodays", first_days=n_days)
    replay(spark, sync.days, sync.target, sync.rules, daily_run_ts, days=sync.file_days())
    return final_target(spark, sync)


def sync_student_deliveries(spark: SparkSession, tables_dir: str, campus_since: date = date(2024, 4, 4)) -> DataFrame:
    """The audited target of a feed delivered in parts, with corrections and, from one day on, a new column.

    Of several files for one part of a day only the newest counts.  Files from
    ``campus_since`` on have the column campus, which the target then gains.
    """
    return load_delivered_days(spark, current_lines(read_table(spark, tables_dir, "student_deliveries")), campus_since)


def load_delivered_days(spark: SparkSession, lines: DataFrame, campus_since: date) -> DataFrame:
    """Load the raw lines of the files that count day by day; the final target."""
    has_campus = F.col("file_day") >= F.lit(campus_since)
    typed = typed_lines(lines.withColumn("campus", F.when(has_campus, F.col("campus"))), DELIVERY_FEED)
    calendar = sorted_file_days(lines)
    sync = stage_student_sync(spark, typed, calendar, "deliveries", replace(AUDITED, compare=DELIVERY_FEED.columns))
    before = [d for d in calendar if d < campus_since]
    replay(spark, sync.days.drop("campus"), sync.target, sync.rules, daily_run_ts, days=before)
    replay(spark, sync.days, sync.target, sync.rules, daily_run_ts, days=calendar)
    return final_target(spark, sync)


def sync_students_created_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay where inserted rows get only a created stamp; updated stays NULL until a change."""
    sync = replay_students(spark, tables_dir, "createdonly", CREATED_ONLY)
    return final_target(spark, sync)


# Read-only reports over the flagship target reuse one materialised replay per
# session and input, as they would read the live target in production.
_REPLAYS: dict[tuple[str, str, str], StudentSync] = {}


def audited_replay(spark: SparkSession, tables_dir: str) -> StudentSync:
    """The flagship replay of this feed in this session, run once and then reused."""
    key = (spark.sparkContext.applicationId, tables_dir, table_version(read_table(spark, tables_dir, "student_days")))
    sync = _REPLAYS.get(key)
    if sync is None:
        sync = replay_students(spark, tables_dir, "audited")
        _REPLAYS[key] = sync
    return sync


def _latest_lines(spark: SparkSession, sync: StudentSync) -> DataFrame:
    return sync.source_of(sync.file_days()[-1])


def students_missing_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows kept although their student is absent from the latest file (NULL keys left out)."""
    sync = audited_replay(spark, tables_dir)
    target = final_target(spark, sync).where(F.col("id").isNotNull())
    return target.join(_latest_lines(spark, sync).select("id"), "id", "left_anti")


STATUSES = ("same", "differs", "target_only", "source_only")


def reconcile_target_with_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count keys that agree, differ, or exist on one side only, target vs latest file.

    Target rows are left-joined to the latest lines (at most one per key), so
    a key repeated many times in the target sits on the side adaptive
    execution can split; keys only the file has come from an anti join
    against the target's distinct keys.  A key repeated in the target counts
    once, as "same" if any of its rows agrees.
    """
    sync = audited_replay(spark, tables_dir)
    values = [c for c in BUSINESS if c != "id"]
    t = final_target(spark, sync).where(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"t_{c}") for c in values])
    s = _latest_lines(spark, sync).where(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"s_{c}") for c in values])
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    in_source = s.withColumn("in_s", F.lit(True))
    per_target_key = (
        t.join(in_source, "id", "left")
        .select("id", F.when(F.col("in_s") & same, 0).when(F.col("in_s"), 1).otherwise(2).alias("rank"))
        .groupBy("id")
        .agg(F.min("rank").alias("rank"))
    )
    source_only = s.select("id").join(t.select("id").distinct(), "id", "left_anti").select("id", F.lit(3).alias("rank"))
    counts = per_target_key.unionByName(source_only).groupBy("rank").agg(F.count(F.lit(1)).alias("n_ids"))
    names = F.array(*[F.lit(x) for x in STATUSES])
    all_statuses = spark.range(len(STATUSES)).select(F.col("id").cast("int").alias("rank"))
    return all_statuses.join(counts, "rank", "left").select(
        F.element_at(names, F.col("rank") + 1).alias("status"), F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids")
    )


def changed_in_run(spark: SparkSession, tables_dir: str, run_day: date = date(2024, 3, 20)) -> DataFrame:
    """Target rows whose last change or insertion came from the load of ``run_day``."""
    sync = audited_replay(spark, tables_dir)
    run_ts = daily_run_ts(run_day)
    return final_target(spark, sync).where(F.col("updated_date") == F.lit(run_ts).cast("timestamp"))


def target_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = utc(2024, 3, 12)) -> DataFrame:
    """The audited target as it stood at ``as_of``, read from the batch that was current then."""
    sync = audited_replay(spark, tables_dir)
    batch = batch_as_of(spark, sync.target.log_path, TARGET_TABLE, as_of)
    return read_target(spark, sync.target, batch)


def target_batches_needed(
    spark: SparkSession, tables_dir: str, now: datetime = utc(2024, 3, 25, 6), retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """When each stored batch of the target was current, and whether reads within the retention time need it."""
    sync = audited_replay(spark, tables_dir)
    log = read_log(spark, sync.target.log_path).where(F.col("table_name") == TARGET_TABLE)
    return batch_validity(log, now - retention)


def query_target_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current target queried with SQL by its storage path, with no catalog entry."""
    sync = audited_replay(spark, tables_dir)
    last = latest_entry(spark, sync.target.log_path, TARGET_TABLE)
    return spark.sql(f"SELECT * FROM parquet.`{batch_path(sync.target.root, last.batch_id)}`")


def publish_student_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The managed catalog copy of the target, read by name (replaced whole by every load)."""
    sync = audited_replay(spark, tables_dir)
    return spark.table(sync.target.publish_as)


def loads_since(spark: SparkSession, tables_dir: str, job_name: str = "student_sync") -> DataFrame:
    """Loads of the target strictly after the job's stored last-run time."""
    sync = audited_replay(spark, tables_dir)
    state = parse_run_state(read_table(spark, tables_dir, "run_state"))
    row = state.where(F.col("job_name") == job_name).select(F.unix_micros("last_run_ts").alias("us")).first()
    since = None if row is None or row.us is None else from_micros(row.us)
    return log_since(spark, sync.target.log_path, TARGET_TABLE, since)


def sync_students_from_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue the legacy target: add its missing updated column, then replay every file."""
    sync = open_student_sync(spark, tables_dir, "fromlegacy", AUDITED, target_schema=None)
    first_ts = daily_run_ts(sync.file_days()[0])
    adopt_table(spark, read_table(spark, tables_dir, "student_record_legacy"), sync.target, first_ts)
    backfill_target_column(spark, sync.target, "updated_date", F.lit(first_ts).cast("timestamp"), first_ts)
    replay(spark, sync.days, sync.target, sync.rules, daily_run_ts, days=sync.file_days())
    return final_target(spark, sync)


def _rerun_last_day(spark: SparkSession, sync: StudentSync) -> LogEntry:
    last_day = sync.file_days()[-1]
    rerun_ts = daily_run_ts(last_day) + timedelta(days=1)
    return sync_run(spark, sync.source_of(last_day), sync.target, sync.rules, rerun_ts, file_day=last_day)


def resync_unchanged_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the last file a day later: a no-op that still publishes; its log row."""
    sync = replay_students(spark, tables_dir, "resync")
    entry = _rerun_last_day(spark, sync)
    return entries_by_seq(spark, sync.target.log_path, TARGET_TABLE, [entry.seq])


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write to the target (no-op runs left out), after a replay and a rerun."""
    sync = replay_students(spark, tables_dir, "history")
    _rerun_last_day(spark, sync)
    return history_of(spark, sync.target.log_path, TARGET_TABLE)


def resume_sync_after_stop(spark: SparkSession, tables_dir: str, stop_day: date | None = None) -> DataFrame:
    """A replay whose load stops after writing its batch, then restarts; the final load log."""
    sync = open_student_sync(spark, tables_dir, "resume")
    days = sync.file_days()
    stop_day = days[len(days) // 2] if stop_day is None else stop_day
    replay(spark, sync.days, sync.target, sync.rules, daily_run_ts, days=[d for d in days if d < stop_day])
    sync_run(spark, sync.source_of(stop_day), sync.target, sync.rules, daily_run_ts(stop_day), file_day=stop_day, stop_after_batch=True)
    replay(spark, sync.days, sync.target, sync.rules, daily_run_ts, days=sync.file_days())
    return table_log(spark, sync.target.log_path, TARGET_TABLE)


def drop_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the target after a replay; the next load recreates it from the last file alone."""
    sync = replay_students(spark, tables_dir, "dropreload")
    last_day = sync.file_days()[-1]
    rerun_ts = daily_run_ts(last_day) + timedelta(days=1)
    drop_target(spark, sync.target, rerun_ts)
    sync_run(spark, sync.source_of(last_day), sync.target, sync.rules, rerun_ts, file_day=last_day)
    return final_target(spark, sync)


def sync_student_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay upserting the business columns only, without audit stamps."""
    sync = replay_students(
        spark, tables_dir, "columns", SyncRules(mode="columns", compare=BUSINESS, source_keys_unique=True, strategy="one_pass"),
        target_schema=TYPED_STUDENT,
    )
    return final_target(spark, sync)


def sync_student_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay loading only unseen students, stamped created; existing rows never change."""
    sync = replay_students(spark, tables_dir, "newkeys", SyncRules(mode="new_keys"))
    return final_target(spark, sync)


def backfill_students_audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship target rebuilt from every daily file in one pass (equal to the replay)."""
    raw = read_table(spark, tables_dir, "student_days")
    out = backfill_audited(typed_lines(raw, STUDENT_FEED), ["id"], VALUES, lambda d: day_start_plus_hours(d, 30), days=raw)
    return out.select(*AUDITED_STUDENT.fieldNames())


def student_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each student record with the days it was valid."""
    return record_history(typed_student_days(spark, tables_dir), "id", VALUES)


def undo_student_load(spark: SparkSession, tables_dir: str, faulty_day: date = date(2024, 3, 20)) -> DataFrame:
    """Take one faulty day's load back out of the target, as if its file had never come.

    The target is rebuilt from the other days in one pass, published, and
    logged as an ``undo``; the day can then be loaded again.
    """
    sync = replay_students(spark, tables_dir, "undo")
    others = sync.days.where(F.col("file_day") != F.lit(faulty_day))
    kept = read_table(spark, tables_dir, "student_days").where(F.col("file_day") != F.lit(faulty_day))
    target = backfill_audited(others, ["id"], VALUES, lambda d: day_start_plus_hours(d, 30), days=kept)
    undone_at = daily_run_ts(sync.file_days()[-1]) + timedelta(hours=1)
    replace_target(spark, target.select(*AUDITED_STUDENT.fieldNames()), sync.target, undone_at, UNDO, file_day=faulty_day)
    return final_target(spark, sync)
