"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory containing the Parquet tables that ``Dataset`` describes, or a
``Dataset`` with custom dates. Reports are computed directly from those tables. A query that runs a
job creates a new lake for it in the session's shared directory, so the input is never modified.
Queries that can be expressed in plain SQL have a file of the same name in ``sql/<module>/``.
"""
