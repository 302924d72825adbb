"""Predefined queries: each takes ``(spark, data_dir)``, runs one job or analysis and returns its result.

``data_dir`` is a dataset as described in `quotemill.sources.datasets`, and is never modified. If a query's
job writes tables, the query runs it against a new warehouse in the cluster's shared folder and reads
the result back from there.

Each module has a companion ``<module>_sql`` with reference implementations in plain DuckDB SQL, written for
clarity rather than scale. The tests check every query against its reference SQL.
"""
