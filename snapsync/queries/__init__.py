"""Ready-made jobs over the student feed and the circuits file.

Each public function takes a SparkSession and the folder holding the input
tables (``student_days``, ``student_record_legacy``, ``circuits``,
``run_state`` as Parquet) and returns a DataFrame.  Jobs that keep state
write it under a fresh folder of the session's work root.
"""
