"""Jobs over the source tables, each a function of (spark, source folder) returning a DataFrame.

Build jobs write into a fresh sandbox (see :mod:`tabula.session`) and return
what reading the finished table back gives; analytics jobs return their result
lazily. Each job's DuckDB statement of the same result, where one exists, is a
module constant next to it (``*_SQL``) and is used by the tests.
"""
