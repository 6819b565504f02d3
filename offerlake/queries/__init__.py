"""Jobs and reports exposed as ``(spark, data_dir)`` functions over a directory of input tables.

Jobs write their output to a new scratch directory, then read it back and return it. Where a result can be
expressed in SQL, a DuckDB reference query over the same tables is defined next to the function,
and the tests compare the two.
"""
