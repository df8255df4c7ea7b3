"""keytally: keyed batch and streaming analytics on Spark.

Reads delimited text lines or typed tables of keyed records (passenger
flights, city populations), validates them, and answers per-key questions:
counts, exact and approximate distinct counts, sums, arg-max, threshold
counts, leaders with ties kept, set merges and upserts, and text reports.

Every operator is a lazy function from DataFrames to DataFrames built from
Spark SQL built-ins, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
