"""Reference SQL (DuckDB dialect) for the jobs over the feed delivered in parts."""

from snapsync.queries.students_sql import TYPED_LINES_CTE

_TYPED = TYPED_LINES_CTE.split("typed_distinct AS")[0].rstrip().rstrip(",").strip()

ARCHIVE_STUDENT_DELIVERIES = """WITH student_days AS (
  SELECT *, CASE WHEN file_day >= DATE '2024-04-04' THEN NULLIF(trim(campus, ' ' || chr(9)), '') END AS place
  FROM student_deliveries
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_day, part_no)
),
""" + _TYPED.replace("SELECT file_day, id,", "SELECT file_day, part_no, file_name, place AS campus, id,") + """
SELECT file_day, part_no, file_name, id, first_name, last_name, birth_date, department, salary, campus, ingestion_date
FROM typed_raw
"""
