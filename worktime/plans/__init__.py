"""Queries over a folder of stored tables: each takes ``(spark, data_dir)``.

Every query reads the whole ``activity_log`` / ``activity_export`` /
``stored_idle`` tables from ``data_dir`` and returns a lazy DataFrame.  The
``*_SQL`` constants beside them state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""
