"""snapsync: load files into tables and keep keyed tables in step with full snapshots.

The library is a set of DataFrame -> DataFrame operators (typing, differences,
upserts) and small jobs that do the I/O around them (landing CSV files, keeping
a batch archive and a load log, publishing catalog tables).  Everything runs as
Spark SQL / DataFrame plans over Parquet; no table format beyond Parquet is
needed.
"""

__version__ = "0.1.0"
