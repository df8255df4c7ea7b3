"""Ready-made jobs composed from the operators.

Each job has a DataFrame-to-DataFrame form and a ``run_*`` form taking
``(spark, tables_dir)`` that reads the stored tables in ``tables_dir``.
Where a job's result can be stated in SQL, the module holds that SQL as a
constant; the tests run it in DuckDB over the same tables and compare.
"""
