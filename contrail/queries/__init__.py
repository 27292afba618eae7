"""Each job as a function of ``(spark, root)``: ``root`` is a folder of input tables.

The functions read the tables they need, run one job over all of their rows, and return
the result as a DataFrame. Jobs that write (exports, day folders, models, streams) keep
their outputs under the session's checkpoint folder, in a place derived from ``root``.
Constants ending in ``_SQL`` state the same result in DuckDB SQL over views named after
the tables; the test suite compares the two.
"""
