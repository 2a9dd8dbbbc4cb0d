"""Predefined jobs over a directory of input tables.

Each job takes a session, the directory and optional keyword arguments, and returns its result. Jobs
that write output take a ``location``, which defaults to a new scratch path that lasts for the
lifetime of the application.

Each module has a companion ``*_sql.py`` with equivalent reference queries in plain SQL (DuckDB
dialect). The tests compare the two.
"""
