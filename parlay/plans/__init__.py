"""End-to-end jobs and the queries built on them.

Every public query takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that also write outputs take an output folder as well.
"""
