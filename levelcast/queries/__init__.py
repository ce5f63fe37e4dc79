"""Built-in analyses and jobs over a data directory, each a function of ``(spark, data_dir)``.

The directory is treated as read-only: all job output goes to scratch space in shared storage. Each
module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, which the tests use as the
reference implementation.
"""
