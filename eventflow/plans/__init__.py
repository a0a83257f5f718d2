"""One function per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Modules are grouped by the table a job reads; each module also holds the
expected results of its jobs as DuckDB SQL constants (``<JOB>_SQL``) used by
the tests.
"""
