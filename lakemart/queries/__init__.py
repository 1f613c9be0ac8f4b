"""Predefined queries that run every job and report on a directory of source tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to a new lake
in the session's checkpoint directory. Each module has a ``<module>_sql`` counterpart that defines
the equivalent DuckDB SQL under the function's name in uppercase; the tests compare the two.
"""
