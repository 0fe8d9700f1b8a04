"""Reference SQL (DuckDB dialect) for the student jobs.

Each constant states, in one declarative query over the raw tables
(``student_days``, ``student_record_legacy``, ``run_state``), what the
corresponding job returns.  The jobs compute the same results step by step
with Spark; the tests run both and compare.  Replays are stated in closed
form: a student's final row follows from the sequence of its appearances.
"""

import re

# Typed lines: trimmed text, strict dates and integers, distinct lines per
# file day, keys with conflicting lines in a file left out.
TYPED_LINES_CTE = r"""
typed_raw AS (
  SELECT file_day, id,
         NULLIF(trim(first_name, ' ' || chr(9)), '') AS first_name,
         NULLIF(trim(last_name, ' ' || chr(9)), '') AS last_name,
         CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(bd, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(bd, '%m/%d/%Y') AS DATE)
         END AS birth_date,
         NULLIF(trim(department, ' ' || chr(9)), '') AS department,
         CASE WHEN regexp_full_match(sal, '[+-]?[0-9]+') THEN TRY_CAST(sal AS INTEGER) END AS salary,
         landed_at AS ingestion_date
  FROM (SELECT *, NULLIF(trim(birth_date, ' ' || chr(9)), '') AS bd,
                  NULLIF(trim(salary, ' ' || chr(9)), '') AS sal
        FROM student_days)
),
typed_distinct AS (SELECT DISTINCT * FROM typed_raw),
typed_conflicts AS (
  SELECT file_day, id FROM typed_distinct WHERE id IS NOT NULL
  GROUP BY file_day, id HAVING count(*) > 1
),
typed AS (
  SELECT d.* FROM typed_distinct d
  WHERE NOT EXISTS (SELECT 1 FROM typed_conflicts c WHERE c.file_day = d.file_day AND c.id = d.id)
)"""

TYPED_STUDENT_DAYS = "WITH " + TYPED_LINES_CTE + """
SELECT file_day, id, first_name, last_name, birth_date, department, salary, ingestion_date FROM typed
"""

# The audited replay in closed form, over a table ``runs(file_day, run_ts)`` of
# the loads applied, in order.  A keyed student's row holds its last appearance's
# values; it was created by the run of its first appearance and last updated by
# the latest run in which its values differed from its previous appearance (an
# insert after the first run counts as an update unless inserts leave the
# updated stamp empty).  Each distinct NULL-key line is inserted once.
def audited_replay_cte(runs_sql: str, inserts_stamp_updated: bool = True) -> str:
    """CTEs ending in ``audited_target`` and ``audited_log`` for the given runs."""
    insert_flag = "n_seen = 1 OR differs" if inserts_stamp_updated else "n_seen > 1 AND differs"
    null_updated = (
        "CASE WHEN min(r.run_no) > 1 THEN arg_min(r.run_ts, r.run_no) END"
        if inserts_stamp_updated
        else "NULL::TIMESTAMPTZ"
    )
    return TYPED_LINES_CTE + f""",
runs AS (SELECT file_day, run_ts, row_number() OVER (ORDER BY run_ts, file_day) AS run_no FROM ({runs_sql})),
replay_typed AS (SELECT t.*, r.run_no, r.run_ts FROM typed t JOIN runs r USING (file_day)),
appearances AS (
  SELECT t.*,
         row_number() OVER w AS n_seen,
         (lag(first_name) OVER w IS DISTINCT FROM first_name
          OR lag(last_name) OVER w IS DISTINCT FROM last_name
          OR lag(birth_date) OVER w IS DISTINCT FROM birth_date
          OR lag(department) OVER w IS DISTINCT FROM department
          OR lag(salary) OVER w IS DISTINCT FROM salary) AS differs
  FROM replay_typed t WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY run_no)
),
keyed_final AS (
  SELECT id,
         arg_max({{'v': first_name}}, run_no).v AS first_name,
         arg_max({{'v': last_name}}, run_no).v AS last_name,
         arg_max({{'v': birth_date}}, run_no).v AS birth_date,
         arg_max({{'v': department}}, run_no).v AS department,
         arg_max({{'v': salary}}, run_no).v AS salary,
         CASE WHEN min(run_no) = 1 THEN arg_min(ingestion_date, run_no) END AS ingestion_date,
         arg_min(run_ts, run_no) AS created_date,
         max(CASE WHEN ({insert_flag}) AND run_no > 1 THEN run_ts END) AS updated_date
  FROM appearances GROUP BY id
),
nullkey_final AS (
  SELECT NULL::BIGINT AS id, r.first_name, r.last_name, r.birth_date, r.department, r.salary,
         CASE WHEN min(r.run_no) = 1 THEN arg_min(r.ingestion_date, r.run_no) END AS ingestion_date,
         arg_min(r.run_ts, r.run_no) AS created_date,
         {null_updated} AS updated_date
  FROM replay_typed r WHERE r.id IS NULL
  GROUP BY r.first_name, r.last_name, r.birth_date, r.department, r.salary
),
audited_target AS (SELECT * FROM keyed_final UNION ALL SELECT * FROM nullkey_final),
run_counts AS (
  SELECT r.run_no, r.file_day, r.run_ts,
         (SELECT count(*) FROM replay_typed t WHERE t.run_no = r.run_no) AS n_source,
         (SELECT count(*) FROM appearances a WHERE a.run_no = r.run_no AND a.n_seen = 1)
         + (SELECT count(*) FROM (SELECT first_name, last_name, birth_date, department, salary, min(run_no) AS first_no
                                  FROM replay_typed WHERE id IS NULL GROUP BY ALL) z WHERE z.first_no = r.run_no) AS n_new,
         (SELECT count(*) FROM appearances a WHERE a.run_no = r.run_no AND a.n_seen > 1 AND a.differs) AS n_changed
  FROM runs r
),
audited_log AS (
  SELECT 'student_record' AS table_name, file_day,
         CAST(sum(CASE WHEN run_no = 1 OR n_new + n_changed > 0 THEN 1 ELSE 0 END) OVER (ORDER BY run_no) AS INTEGER) AS batch_id,
         run_ts AS batch_ts,
         CASE WHEN run_no = 1 THEN 'write' WHEN n_new + n_changed > 0 THEN 'merge' ELSE 'noop' END AS operation,
         n_source, n_new AS n_inserted, CASE WHEN run_no = 1 THEN 0 ELSE n_changed END AS n_updated,
         sum(n_new) OVER (ORDER BY run_no) AS n_rows, run_no
  FROM run_counts
)"""


# Daily loads: one run per file day, at 06:00 UTC the next day.
DAILY_RUNS = "SELECT DISTINCT file_day, timezone('UTC', file_day + INTERVAL 30 HOUR) AS run_ts FROM student_days"
TARGET_COLUMNS = "id, first_name, last_name, birth_date, department, salary, ingestion_date, created_date, updated_date"
LOG_COLUMNS = "table_name, file_day, batch_id, batch_ts, operation, n_source, n_inserted, n_updated, n_rows"

SYNC_STUDENTS_AUDITED = "WITH " + audited_replay_cte(DAILY_RUNS) + f"""
SELECT {TARGET_COLUMNS} FROM audited_target
"""

SYNC_STUDENTS_RUN_LOG = "WITH " + audited_replay_cte(DAILY_RUNS) + f"""
SELECT {LOG_COLUMNS} FROM audited_log
"""

RESUME_SYNC_AFTER_STOP = SYNC_STUDENTS_RUN_LOG

TARGET_BATCHES_NEEDED = f"""
SELECT batch_id, batch_ts AS valid_from, lead(batch_ts) OVER (ORDER BY batch_id) AS valid_to,
       coalesce(lead(batch_ts) OVER (ORDER BY batch_id) > TIMESTAMPTZ '2024-03-18 06:00:00+00', true) AS needed
FROM ({SYNC_STUDENTS_RUN_LOG}) WHERE operation <> 'noop'
"""

SYNC_STUDENTS_TWO_DAYS = "WITH " + audited_replay_cte(
    "SELECT * FROM (" + DAILY_RUNS + ") ORDER BY file_day LIMIT 2"
) + f"""
SELECT {TARGET_COLUMNS} FROM audited_target
"""

SYNC_STUDENTS_CREATED_ONLY = "WITH " + audited_replay_cte(DAILY_RUNS, inserts_stamp_updated=False) + f"""
SELECT {TARGET_COLUMNS} FROM audited_target
"""



def _with_campus(sql: str) -> str:
    """The same statement for a feed with one more text column, treated like department."""
    lines = r"\n( *(?:NULLIF|OR lag|arg_max)\(.*department.*)"
    sql = re.sub(lines, lambda m: m[0] + "\n" + m[1].replace("department", "campus"), sql)
    return sql.replace("r.department,", "r.department, r.campus,")


# Of several files for one part of a day, the newest counts; the day landed with the newest of these.
SYNC_STUDENT_DELIVERIES = """WITH newest AS (
  SELECT file_day, part_no, max(landed_at) AS landed_at FROM student_deliveries GROUP BY ALL
),
student_days AS (
  SELECT d.* REPLACE ((SELECT max(n.landed_at) FROM newest n WHERE n.file_day = d.file_day) AS landed_at)
  FROM student_deliveries d SEMI JOIN newest USING (file_day, part_no, landed_at)
),""" + _with_campus(audited_replay_cte(DAILY_RUNS)) + f"""
SELECT {TARGET_COLUMNS}, campus FROM audited_target
"""

PUBLISH_STUDENT_RECORD = SYNC_STUDENTS_AUDITED
QUERY_TARGET_BY_PATH = SYNC_STUDENTS_AUDITED

# The target as it stood at 2024-03-12 00:00 UTC: the runs at or before that time.
TARGET_AS_OF = "WITH " + audited_replay_cte(
    "SELECT * FROM (" + DAILY_RUNS + ") WHERE run_ts <= TIMESTAMPTZ '2024-03-12 00:00:00+00'"
) + f"""
SELECT {TARGET_COLUMNS} FROM audited_target
"""



_AUDITED = "WITH " + audited_replay_cte(DAILY_RUNS)

STUDENTS_MISSING_FROM_FEED = _AUDITED + f"""
SELECT {TARGET_COLUMNS} FROM audited_target a
WHERE a.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.file_day = (SELECT max(file_day) FROM typed) AND t.id = a.id)
"""

CHANGED_IN_RUN = _AUDITED + f"""
SELECT {TARGET_COLUMNS} FROM audited_target
WHERE updated_date = TIMESTAMPTZ '2024-03-21 06:00:00+00'
"""

RECONCILE_TARGET_WITH_LATEST = _AUDITED + r""",
tgt AS (SELECT * FROM audited_target WHERE id IS NOT NULL),
src AS (SELECT * FROM typed WHERE file_day = (SELECT max(file_day) FROM typed) AND id IS NOT NULL),
per_id AS (
  SELECT coalesce(t.id, s.id) AS id,
         min(CASE WHEN t.id IS NOT NULL AND s.id IS NOT NULL
                   AND t.first_name IS NOT DISTINCT FROM s.first_name AND t.last_name IS NOT DISTINCT FROM s.last_name
                   AND t.birth_date IS NOT DISTINCT FROM s.birth_date AND t.department IS NOT DISTINCT FROM s.department
                   AND t.salary IS NOT DISTINCT FROM s.salary THEN 0
                  WHEN t.id IS NOT NULL AND s.id IS NOT NULL THEN 1
                  WHEN t.id IS NOT NULL THEN 2 ELSE 3 END) AS r
  FROM tgt t FULL OUTER JOIN src s ON t.id = s.id
  GROUP BY 1
),
statuses AS (SELECT * FROM (VALUES (0, 'same'), (1, 'differs'), (2, 'target_only'), (3, 'source_only')) v(r, status))
SELECT st.status, (SELECT count(*) FROM per_id p WHERE p.r = st.r) AS n_ids FROM statuses st
"""

LOAD_HISTORY = "WITH " + audited_replay_cte(DAILY_RUNS) + """
SELECT batch_id, batch_ts, operation, n_rows FROM audited_log WHERE operation <> 'noop'
"""

LOADS_SINCE = "WITH " + audited_replay_cte(DAILY_RUNS) + rf""",
wm AS (
  SELECT CASE WHEN regexp_full_match(last_run_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
              THEN TRY_CAST(last_run_timestamp || '+00:00' AS TIMESTAMPTZ) END AS t
  FROM run_state WHERE job_name = 'student_sync'
)
SELECT {LOG_COLUMNS} FROM audited_log
WHERE (SELECT t FROM wm) IS NULL OR batch_ts > (SELECT t FROM wm)
"""

# The last file loaded once more a day later: nothing changes, one no-op log row.
RESYNC_UNCHANGED_DAY = "WITH " + audited_replay_cte(DAILY_RUNS) + """
SELECT table_name, file_day, batch_id, batch_ts + INTERVAL 1 DAY AS batch_ts, 'noop' AS operation,
       n_source, 0::BIGINT AS n_inserted, 0::BIGINT AS n_updated, n_rows
FROM audited_log WHERE run_no = (SELECT max(run_no) FROM audited_log)
"""

# After a drop, the last file reloaded a day later becomes the whole target.
DROP_AND_RELOAD = "WITH " + TYPED_LINES_CTE + """
SELECT id, first_name, last_name, birth_date, department, salary, ingestion_date,
       timezone('UTC', file_day + INTERVAL 54 HOUR) AS created_date, NULL::TIMESTAMPTZ AS updated_date
FROM typed WHERE file_day = (SELECT max(file_day) FROM typed)
"""


# Raw lines that are rejected or lose a value while being typed.
STUDENT_LINE_ISSUES = "WITH " + TYPED_LINES_CTE + r""",
raw_lines AS (
  SELECT file_day, id, first_name, last_name, birth_date, department, salary, count(*) AS n_copies
  FROM student_days GROUP BY ALL
),
checked AS (
  SELECT r.*,
         NULLIF(trim(r.birth_date, ' ' || chr(9)), '') AS bd,
         NULLIF(trim(r.salary, ' ' || chr(9)), '') AS sal
  FROM raw_lines r
),
issues AS (
  SELECT c.*, unnest([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN bd IS NOT NULL AND NOT coalesce(
           (regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(bd, '%Y-%m-%d') IS NOT NULL)
        OR (regexp_full_match(bd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(bd, '%m/%d/%Y') IS NOT NULL), false)
         THEN 'bad_birth_date' END,
    CASE WHEN sal IS NOT NULL AND NOT coalesce(regexp_full_match(sal, '[+-]?[0-9]+') AND TRY_CAST(sal AS INTEGER) IS NOT NULL, false)
         THEN 'bad_salary' END,
    CASE WHEN EXISTS (SELECT 1 FROM typed_conflicts k WHERE k.file_day = c.file_day AND k.id = c.id)
         THEN 'conflicting_id' END
  ]) AS issue
  FROM checked c
)
SELECT file_day, id, first_name, last_name, birth_date, department, salary, issue, n_copies
FROM issues WHERE issue IS NOT NULL
"""

DAILY_CHANGE_SUMMARY = "WITH " + TYPED_LINES_CTE + r""",
days AS (SELECT DISTINCT file_day FROM student_days),
cal AS (SELECT file_day, lag(file_day) OVER (ORDER BY file_day) AS prev_day FROM days),
keyed AS (SELECT * FROM typed WHERE id IS NOT NULL),
firsts AS (SELECT id, min(file_day) AS d FROM keyed GROUP BY id)
SELECT c.file_day,
       (SELECT count(*) FROM student_days s WHERE s.file_day = c.file_day) AS n_lines,
       (SELECT count(*) FROM typed t WHERE t.file_day = c.file_day) AS n_rows,
       (SELECT count(*) FROM firsts f WHERE f.d = c.file_day) AS n_new_ids,
       (SELECT count(*) FROM keyed p WHERE p.file_day = c.prev_day
          AND NOT EXISTS (SELECT 1 FROM keyed q WHERE q.file_day = c.file_day AND q.id = p.id)) AS n_dropped_ids,
       (SELECT count(*) FROM keyed p JOIN keyed q ON q.id = p.id
          WHERE p.file_day = c.prev_day AND q.file_day = c.file_day
            AND (p.first_name IS DISTINCT FROM q.first_name OR p.last_name IS DISTINCT FROM q.last_name
                 OR p.birth_date IS DISTINCT FROM q.birth_date OR p.department IS DISTINCT FROM q.department
                 OR p.salary IS DISTINCT FROM q.salary)) AS n_changed_ids
FROM cal c
"""

LATE_FILES = r"""
WITH files AS (SELECT DISTINCT file_day, file_name, landed_at FROM student_days)
SELECT f.file_day, f.file_name, f.landed_at, count(*) AS overtaken_by
FROM files f JOIN files o ON o.file_day > f.file_day AND o.landed_at < f.landed_at
GROUP BY ALL
"""

STUDENT_DAY_DIFF = r"""
WITH last_two AS (SELECT DISTINCT file_day FROM student_days ORDER BY file_day DESC LIMIT 2)
SELECT id, first_name, last_name, birth_date, department, salary
FROM student_days WHERE file_day = (SELECT max(file_day) FROM last_two)
EXCEPT
SELECT id, first_name, last_name, birth_date, department, salary
FROM student_days WHERE file_day = (SELECT min(file_day) FROM last_two)
"""

PAIR_WITH_LEGACY = "WITH " + TYPED_LINES_CTE + r"""
SELECT s.id, s.first_name, s.last_name, s.birth_date, s.department, s.salary,
       t.id AS t_id, t.first_name AS t_first_name, t.last_name AS t_last_name, t.birth_date AS t_birth_date,
       t.department AS t_department, t.salary AS t_salary, t.created_date AS t_created_date
FROM (SELECT * FROM typed WHERE file_day = (SELECT max(file_day) FROM typed)) s
LEFT JOIN student_record_legacy t ON t.id = s.id
"""

NEW_STUDENTS_VS_LEGACY = "WITH " + TYPED_LINES_CTE + r"""
SELECT s.id, s.first_name, s.last_name, s.birth_date, s.department, s.salary
FROM typed s
WHERE s.file_day = (SELECT min(file_day) FROM student_days)
  AND NOT EXISTS (SELECT 1 FROM student_record_legacy t WHERE t.id = s.id)
"""

STUDENTS_IN_THREE_FILES = "WITH " + TYPED_LINES_CTE + r""",
days AS (SELECT file_day, row_number() OVER (ORDER BY file_day) - 1 AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT file_day FROM student_days)),
pick AS (SELECT (SELECT file_day FROM days WHERE i = 0) AS d1,
                (SELECT file_day FROM days WHERE i = n // 2) AS d2,
                (SELECT file_day FROM days WHERE i = n - 1) AS d3
         FROM days LIMIT 1)
SELECT c.id, c.first_name, c.last_name, c.department,
       a.salary AS salary_first, b.salary AS salary_middle, c.salary AS salary_last
FROM pick
JOIN typed c ON c.file_day = pick.d3 AND c.id IS NOT NULL
JOIN typed a ON a.file_day = pick.d1 AND a.id = c.id
JOIN typed b ON b.file_day = pick.d2 AND b.id = c.id
"""

LAST_RUN_WATERMARK = r"""
SELECT job_name,
       CASE WHEN regexp_full_match(last_run_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(last_run_timestamp || '+00:00' AS TIMESTAMPTZ) END AS last_run_ts
FROM run_state
"""

# Single upsert steps against the legacy target.  Source: the last file's typed lines.
_LAST_DAY = "WITH " + TYPED_LINES_CTE + r""",
src AS (SELECT id, first_name, last_name, birth_date, department, salary, ingestion_date
        FROM typed WHERE file_day = (SELECT max(file_day) FROM typed))
"""

UPSERT_ALL = _LAST_DAY + r"""
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN s.id IS NULL THEN t.first_name ELSE s.first_name END AS first_name,
       CASE WHEN s.id IS NULL THEN t.last_name ELSE s.last_name END AS last_name,
       CASE WHEN s.id IS NULL THEN t.birth_date ELSE s.birth_date END AS birth_date,
       CASE WHEN s.id IS NULL THEN t.department ELSE s.department END AS department,
       CASE WHEN s.id IS NULL THEN t.salary ELSE s.salary END AS salary,
       CASE WHEN s.id IS NULL THEN t.ingestion_date ELSE s.ingestion_date END AS ingestion_date,
       t.created_date
FROM student_record_legacy t LEFT JOIN src s ON s.id = t.id
UNION ALL
SELECT s.id, s.first_name, s.last_name, s.birth_date, s.department, s.salary, s.ingestion_date, NULL::TIMESTAMPTZ
FROM src s WHERE NOT EXISTS (SELECT 1 FROM student_record_legacy t WHERE t.id = s.id)
"""

UPSERT_COLUMNS = _LAST_DAY + r"""
SELECT t.id,
       CASE WHEN s.id IS NULL THEN t.first_name ELSE s.first_name END AS first_name,
       CASE WHEN s.id IS NULL THEN t.last_name ELSE s.last_name END AS last_name,
       CASE WHEN s.id IS NULL THEN t.birth_date ELSE s.birth_date END AS birth_date,
       CASE WHEN s.id IS NULL THEN t.department ELSE s.department END AS department,
       CASE WHEN s.id IS NULL THEN t.salary ELSE s.salary END AS salary,
       t.ingestion_date, t.created_date
FROM student_record_legacy t LEFT JOIN src s ON s.id = t.id
UNION ALL
SELECT s.id, s.first_name, s.last_name, s.birth_date, s.department, s.salary, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ
FROM src s WHERE NOT EXISTS (SELECT 1 FROM student_record_legacy t WHERE t.id = s.id)
"""

UPDATE_MATCHED_ONLY = _LAST_DAY + r"""
SELECT t.id,
       CASE WHEN s.id IS NULL THEN t.first_name ELSE s.first_name END AS first_name,
       CASE WHEN s.id IS NULL THEN t.last_name ELSE s.last_name END AS last_name,
       CASE WHEN s.id IS NULL THEN t.birth_date ELSE s.birth_date END AS birth_date,
       CASE WHEN s.id IS NULL THEN t.department ELSE s.department END AS department,
       CASE WHEN s.id IS NULL THEN t.salary ELSE s.salary END AS salary,
       t.ingestion_date, t.created_date
FROM student_record_legacy t LEFT JOIN src s ON s.id = t.id
"""

INSERT_NEW_ONLY = _LAST_DAY + r"""
SELECT * FROM student_record_legacy
UNION ALL
SELECT s.*, NULL::TIMESTAMPTZ FROM src s
WHERE NOT EXISTS (SELECT 1 FROM student_record_legacy t WHERE t.id = s.id)
"""

# One audited step: the first file's changed lines applied to the legacy target
# (with an empty updated column), run at the next day 06:00 UTC.
_AUDITED_STEP = "WITH " + TYPED_LINES_CTE + r""",
run AS (SELECT min(file_day) AS d, timezone('UTC', min(file_day) + INTERVAL 30 HOUR) AS ts FROM typed),
src AS (SELECT id, first_name, last_name, birth_date, department, salary FROM typed WHERE file_day = (SELECT d FROM run)),
changed AS (
  SELECT * FROM src
  EXCEPT
  SELECT id, first_name, last_name, birth_date, department, salary FROM student_record_legacy
)
SELECT t.id,
       CASE WHEN c.id IS NULL THEN t.first_name ELSE c.first_name END AS first_name,
       CASE WHEN c.id IS NULL THEN t.last_name ELSE c.last_name END AS last_name,
       CASE WHEN c.id IS NULL THEN t.birth_date ELSE c.birth_date END AS birth_date,
       CASE WHEN c.id IS NULL THEN t.department ELSE c.department END AS department,
       CASE WHEN c.id IS NULL THEN t.salary ELSE c.salary END AS salary,
       t.ingestion_date, t.created_date,
       CASE WHEN c.id IS NULL THEN NULL ELSE (SELECT ts FROM run) END AS updated_date
FROM student_record_legacy t LEFT JOIN changed c ON c.id = t.id
UNION ALL
SELECT c.id, c.first_name, c.last_name, c.birth_date, c.department, c.salary, NULL::TIMESTAMPTZ,
       (SELECT ts FROM run), {inserted_updated}
FROM changed c WHERE NOT EXISTS (SELECT 1 FROM student_record_legacy t WHERE t.id = c.id)
"""
UPSERT_AUDITED = _AUDITED_STEP.replace("{inserted_updated}", "(SELECT ts FROM run)")
UPSERT_CREATED_ONLY = _AUDITED_STEP.replace("{inserted_updated}", "NULL::TIMESTAMPTZ")

SYNC_STUDENT_COLUMNS = _AUDITED + """
SELECT id, first_name, last_name, birth_date, department, salary, ingestion_date FROM audited_target
"""

# Only unseen keys are loaded: a keyed student keeps its first appearance; every
# NULL-key line of every run is inserted.
SYNC_STUDENT_NEW_KEYS = "WITH " + audited_replay_cte(DAILY_RUNS) + f"""
SELECT id,
       arg_min({{'v': first_name}}, run_no).v AS first_name, arg_min({{'v': last_name}}, run_no).v AS last_name,
       arg_min({{'v': birth_date}}, run_no).v AS birth_date, arg_min({{'v': department}}, run_no).v AS department,
       arg_min({{'v': salary}}, run_no).v AS salary, arg_min(ingestion_date, run_no) AS ingestion_date,
       arg_min(run_ts, run_no) AS created_date, NULL::TIMESTAMPTZ AS updated_date
FROM replay_typed WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT id, first_name, last_name, birth_date, department, salary, ingestion_date, run_ts, NULL::TIMESTAMPTZ
FROM replay_typed WHERE id IS NULL
"""

# The snapshot archive: files numbered in landing order.
ARCHIVE_CTE = TYPED_LINES_CTE + """,
arrivals AS (
  SELECT file_day, landed_at AS batch_ts, CAST(row_number() OVER (ORDER BY landed_at, file_day) AS INTEGER) AS batch_id
  FROM (SELECT DISTINCT file_day, landed_at FROM student_days)
),
archive AS (
  SELECT a.batch_id, a.batch_ts, t.file_day, t.id, t.first_name, t.last_name, t.birth_date, t.department,
         t.salary, t.ingestion_date
  FROM typed t JOIN arrivals a USING (file_day)
)"""

ARCHIVE_STUDENT_FILES = "WITH " + ARCHIVE_CTE + """
SELECT * FROM archive
"""

SNAPSHOT_COLS = "file_day, id, first_name, last_name, birth_date, department, salary, ingestion_date"

SNAPSHOT_LATEST = "WITH " + ARCHIVE_CTE + f"""
SELECT {SNAPSHOT_COLS} FROM archive WHERE batch_id = (SELECT max(batch_id) FROM arrivals)
"""

SNAPSHOT_AS_OF = "WITH " + ARCHIVE_CTE + f"""
SELECT {SNAPSHOT_COLS} FROM archive
WHERE batch_id = (SELECT max(batch_id) FROM arrivals WHERE batch_ts <= TIMESTAMPTZ '2024-03-12 00:00:00+00')
"""

_NULL_SAFE_SAME = """p.id IS NOT DISTINCT FROM c.id AND p.first_name IS NOT DISTINCT FROM c.first_name
  AND p.last_name IS NOT DISTINCT FROM c.last_name AND p.birth_date IS NOT DISTINCT FROM c.birth_date
  AND p.department IS NOT DISTINCT FROM c.department AND p.salary IS NOT DISTINCT FROM c.salary"""

CHANGES_SINCE_LAST_RUN = "WITH " + ARCHIVE_CTE + rf""",
wm AS (
  SELECT CASE WHEN regexp_full_match(last_run_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
              THEN TRY_CAST(last_run_timestamp || '+00:00' AS TIMESTAMPTZ) END AS t
  FROM run_state WHERE job_name = 'student_changes'
),
cur AS (
  SELECT DISTINCT batch_id, file_day, id, first_name, last_name, birth_date, department, salary FROM archive
  WHERE (SELECT t FROM wm) IS NULL OR batch_ts > (SELECT t FROM wm)
)
SELECT * FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM archive p WHERE p.batch_id = c.batch_id - 1 AND {_NULL_SAFE_SAME})
"""

EXTRACT_STUDENT_CHANGES = "WITH " + TYPED_LINES_CTE + f""",
numbered AS (
  SELECT t.*, CAST(d.n AS INTEGER) AS batch_id FROM typed t
  JOIN (SELECT file_day, row_number() OVER (ORDER BY file_day) AS n FROM (SELECT DISTINCT file_day FROM student_days)) d USING (file_day)
),
cur AS (SELECT DISTINCT batch_id, file_day, id, first_name, last_name, birth_date, department, salary FROM numbered)
SELECT * FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM numbered p WHERE p.batch_id = c.batch_id - 1 AND {_NULL_SAFE_SAME})
"""

# Watermarked syncs: run k (one hour after the k-th landing) reads the archive as
# of the previous run's time (the first run: its own time).
AS_OF_READS_CTE = ARCHIVE_CTE + """,
as_of_runs AS (
  SELECT batch_id AS k, batch_ts + INTERVAL 1 HOUR AS run_ts,
         lag(batch_ts + INTERVAL 1 HOUR) OVER (ORDER BY batch_id) AS prev_run_ts
  FROM arrivals
),
as_of_reads AS (
  SELECT r.k, (SELECT max(a.batch_id) FROM arrivals a WHERE a.batch_ts <= coalesce(r.prev_run_ts, r.run_ts)) AS b
  FROM as_of_runs r
),
read_rows AS (SELECT x.* FROM archive x WHERE x.batch_id IN (SELECT b FROM as_of_reads)),
as_of_keyed AS (
  SELECT id, arg_max({'r': {'first_name': first_name, 'last_name': last_name, 'birth_date': birth_date,
                            'department': department, 'salary': salary, 'ingestion_date': ingestion_date}}, batch_id).r AS r
  FROM read_rows WHERE id IS NOT NULL GROUP BY id
)"""

AS_OF_COLUMNS = "id, first_name, last_name, birth_date, department, salary, ingestion_date"

SYNC_STUDENTS_AS_OF = "WITH " + AS_OF_READS_CTE + f"""
SELECT id, r.first_name, r.last_name, r.birth_date, r.department, r.salary, r.ingestion_date FROM as_of_keyed
UNION ALL
SELECT DISTINCT {AS_OF_COLUMNS} FROM read_rows WHERE id IS NULL
"""

BACKFILL_STUDENTS_AS_OF = SYNC_STUDENTS_AS_OF

SYNC_STUDENTS_PARTITIONED = "WITH " + AS_OF_READS_CTE + f"""
SELECT id, r.first_name, r.last_name, r.birth_date, r.department, r.salary, r.ingestion_date FROM as_of_keyed
UNION ALL
SELECT {AS_OF_COLUMNS} FROM as_of_reads JOIN archive x ON x.batch_id = as_of_reads.b WHERE x.id IS NULL
"""

BACKFILL_UPDATED_COLUMN = """
SELECT *, timezone('UTC', (SELECT min(file_day) FROM student_days) + INTERVAL 30 HOUR) AS updated_date
FROM student_record_legacy
"""

OVERWRITE_KEEP_COLUMNS = "WITH " + TYPED_LINES_CTE + """
SELECT id, first_name, last_name, birth_date, department, salary, ingestion_date,
       NULL::TIMESTAMPTZ AS created_date, file_day
FROM typed WHERE file_day = (SELECT max(file_day) FROM typed)
"""

PROVISION_STUDENT_TABLE = "WITH " + TYPED_LINES_CTE + """
SELECT id, first_name, last_name, birth_date, department, salary, ingestion_date,
       NULL::TIMESTAMPTZ AS created_date, NULL::TIMESTAMPTZ AS updated_date
FROM typed WHERE file_day = (SELECT min(file_day) FROM typed)
"""

DEPARTMENT_PARTITIONED_ARCHIVE = TYPED_STUDENT_DAYS



# Continuing the legacy target: its rows get updated = the first run's time, then
# every run (the first included) applies the later-run rules.  A legacy key is
# first changed by the earliest appearance whose values none of its legacy rows
# hold; after that, by every appearance that differs from the one before.  Then
# all its rows carry the last appearance's values.  New keys and new NULL-key
# lines are inserted with created = updated = the run time and no ingestion date.
_SAME_AS_LEGACY = """l.first_name IS NOT DISTINCT FROM {a}.first_name AND l.last_name IS NOT DISTINCT FROM {a}.last_name
     AND l.birth_date IS NOT DISTINCT FROM {a}.birth_date AND l.department IS NOT DISTINCT FROM {a}.department
     AND l.salary IS NOT DISTINCT FROM {a}.salary"""

SYNC_STUDENTS_FROM_LEGACY = "WITH " + audited_replay_cte(DAILY_RUNS) + f""",
first_run AS (SELECT run_ts AS ts FROM runs WHERE run_no = 1),
legacy_seen AS (
  SELECT a.*,
         EXISTS (SELECT 1 FROM student_record_legacy l WHERE l.id = a.id) AS known,
         EXISTS (SELECT 1 FROM student_record_legacy l WHERE l.id = a.id AND {_SAME_AS_LEGACY.format(a="a")}) AS held
  FROM appearances a
),
first_change AS (SELECT id, min(run_no) AS f FROM legacy_seen WHERE known AND NOT held GROUP BY id),
changes AS (
  SELECT s.*, CASE WHEN s.known THEN fc.f IS NOT NULL AND (s.run_no = fc.f OR (s.run_no > fc.f AND s.differs))
                   ELSE s.n_seen = 1 OR s.differs END AS is_change
  FROM legacy_seen s LEFT JOIN first_change fc USING (id)
),
per_id AS (
  SELECT id, bool_or(is_change) AS any_change, max(CASE WHEN is_change THEN run_ts END) AS last_change,
         min(run_ts) AS first_ts,
         arg_max({{'first_name': first_name, 'last_name': last_name, 'birth_date': birth_date,
                   'department': department, 'salary': salary}}, run_no) AS v
  FROM changes GROUP BY id
)
SELECT l.id,
       CASE WHEN p.any_change THEN p.v.first_name ELSE l.first_name END AS first_name,
       CASE WHEN p.any_change THEN p.v.last_name ELSE l.last_name END AS last_name,
       CASE WHEN p.any_change THEN p.v.birth_date ELSE l.birth_date END AS birth_date,
       CASE WHEN p.any_change THEN p.v.department ELSE l.department END AS department,
       CASE WHEN p.any_change THEN p.v.salary ELSE l.salary END AS salary,
       l.ingestion_date, l.created_date,
       coalesce(p.last_change, (SELECT ts FROM first_run)) AS updated_date
FROM student_record_legacy l LEFT JOIN per_id p ON p.id = l.id
WHERE l.id IS NOT NULL
UNION ALL
SELECT p.id, p.v.first_name, p.v.last_name, p.v.birth_date, p.v.department, p.v.salary,
       NULL::TIMESTAMPTZ, p.first_ts, p.last_change
FROM per_id p WHERE NOT EXISTS (SELECT 1 FROM student_record_legacy l WHERE l.id = p.id)
UNION ALL
SELECT l.*, (SELECT ts FROM first_run) FROM student_record_legacy l WHERE l.id IS NULL
UNION ALL
SELECT NULL::BIGINT, r.first_name, r.last_name, r.birth_date, r.department, r.salary, NULL::TIMESTAMPTZ,
       min(r.run_ts), min(r.run_ts)
FROM replay_typed r
WHERE r.id IS NULL
  AND NOT EXISTS (SELECT 1 FROM student_record_legacy l WHERE l.id IS NULL AND {_SAME_AS_LEGACY.format(a="r")})
GROUP BY r.first_name, r.last_name, r.birth_date, r.department, r.salary
"""

BACKFILL_STUDENTS_AUDITED = SYNC_STUDENTS_AUDITED

RECOVER_MISSING_IDS = "WITH " + TYPED_LINES_CTE + r""",
lost AS (SELECT *, row_number() OVER () AS line FROM typed WHERE id IS NULL),
candidates AS (
  SELECT DISTINCT l.line, t.id
  FROM lost l JOIN typed t ON t.id IS NOT NULL AND t.file_day <> l.file_day AND t.first_name = l.first_name
                          AND t.last_name = l.last_name AND t.birth_date = l.birth_date
  WHERE NOT EXISTS (SELECT 1 FROM student_days s WHERE s.file_day = l.file_day AND s.id = t.id)
),
counted AS (SELECT l.*, count(c.id) AS n, min(c.id) AS candidate FROM lost l LEFT JOIN candidates c USING (line) GROUP BY ALL),
recovered AS (
  SELECT *, CASE WHEN n = 1 AND count(*) FILTER (n = 1) OVER (PARTITION BY file_day, candidate) = 1 THEN candidate END AS recovered_id
  FROM counted
)
SELECT file_day, first_name, last_name, birth_date, department, salary, n AS n_candidates, recovered_id FROM recovered
"""

STUDENT_ENROLMENT_PERIODS = RECOVER_MISSING_IDS.rsplit("SELECT file_day, first_name", 1)[0].rstrip() + """,
calendar AS (SELECT file_day, row_number() OVER (ORDER BY file_day) AS day_no FROM (SELECT DISTINCT file_day FROM student_days)),
listed AS (
  SELECT DISTINCT id, day_no, file_day
  FROM (SELECT id, file_day FROM student_days WHERE id IS NOT NULL
        UNION SELECT recovered_id, file_day FROM recovered WHERE recovered_id IS NOT NULL) JOIN calendar USING (file_day)
),
runs AS (SELECT *, day_no - row_number() OVER (PARTITION BY id ORDER BY day_no) AS run FROM listed)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY min(file_day)) AS INTEGER) AS period_no,
       min(file_day) AS first_day, max(file_day) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       max(file_day) = (SELECT max(file_day) FROM calendar) AS still_listed
FROM runs GROUP BY id, run
"""

STUDENT_FIELD_CHANGES = "WITH " + TYPED_LINES_CTE + r""",
cal AS (SELECT file_day, lead(file_day) OVER (ORDER BY file_day) AS next_day FROM (SELECT DISTINCT file_day FROM typed)),
pairs AS (
  SELECT c.file_day, c.id,
         unnest(['first_name', 'last_name', 'birth_date', 'department', 'salary']) AS column_name,
         unnest([p.first_name, p.last_name, CAST(p.birth_date AS VARCHAR), p.department, CAST(p.salary AS VARCHAR)]) AS old_value,
         unnest([c.first_name, c.last_name, CAST(c.birth_date AS VARCHAR), c.department, CAST(c.salary AS VARCHAR)]) AS new_value
  FROM typed c
  JOIN cal ON cal.next_day = c.file_day
  JOIN typed p ON p.file_day = cal.file_day AND p.id = c.id
  WHERE c.id IS NOT NULL
)
SELECT file_day, id, column_name, old_value, new_value FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""
