"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory with one ``<table>.parquet`` for each table in ``latecast.schemas``.
A query that runs a full job writes the job's outputs to a new directory under
``spark.checkpoint.dir`` and returns the stored result.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use
as a reference for the Spark results.
"""
