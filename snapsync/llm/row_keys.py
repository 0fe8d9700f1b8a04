"""A key for each row of a table, for decisions that must not depend on its ids."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.session import new_workspace

ROW = "_row_key"


def with_row_key(table: DataFrame) -> DataFrame:
    """``table`` with a column ``_row_key`` that tells its rows apart and is the same in every job.

    It comes from the file and the place in it from which a row is read.  A table that
    isn't read from files is written to the shared folder first.
    """
    key = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW)
    try:
        return table.select("*", key)
    except AnalysisException:
        folder = new_workspace(table.sparkSession, "rows")
        table.write.parquet(folder)
        return table.sparkSession.read.parquet(folder).select("*", key)
