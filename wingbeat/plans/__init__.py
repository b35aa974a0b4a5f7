"""Predefined queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that passes the tables to a report, job, stream or
model. The companion ``<module>_sql`` modules hold equivalent DuckDB reference SQL, written for
clarity rather than speed, and the tests check that both return the same results.
"""
