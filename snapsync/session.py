"""Where the library keeps its state, and how it pins times to UTC.

Jobs write batches, load logs and scratch tables under the folder the session
names in ``spark.checkpoint.dir``: on a cluster that setting points at shared
storage every executor can reach.  Only a local session without the setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for this library's files.

    Read from ``spark.checkpoint.dir``.  A local-mode session without that
    setting gets a fresh temporary folder, which is also registered as the
    checkpoint folder; a cluster session without it is refused, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so that snapsync can keep its tables there"
            )
        root = tempfile.mkdtemp(prefix="snapsync-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    return f"{work_root(spark)}/snapsync/{label}-{uuid.uuid4().hex[:12]}"


def new_database_name(label: str) -> str:
    """A fresh catalog database name, so that concurrent runs never collide."""
    return f"snapsync_{label}_{uuid.uuid4().hex[:10]}"


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0
) -> datetime:
    """An aware UTC datetime; Spark turns it into the same instant in any session time zone."""
    return datetime(year, month, day, hour, minute, second, micro, tzinfo=timezone.utc)


def day_plus_hours(day: date, hours: float) -> datetime:
    """Midnight UTC of ``day`` plus a number of hours, as an aware datetime."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(hours=hours)


def from_micros(micros: int) -> datetime:
    """An aware UTC datetime from epoch microseconds (how jobs read times back from Spark)."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def literal_rows(spark: SparkSession, schema, rows) -> "DataFrame":
    """A small DataFrame of a few Python rows, built from JVM literals.

    Used for log and state rows.  Unlike ``createDataFrame`` on Python
    objects it needs no Python worker to run, and an empty ``rows`` gives an
    empty, typed DataFrame.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    out = None
    for row in rows:
        one = spark.range(1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(schema.fields, row)]
        )
        out = one if out is None else out.unionByName(one)
    return out
