"""The jobs, one package per subject.

In each package, `queries` runs the jobs over a lake, `sql` states their results independently in DuckDB's SQL for
the tests, and the other modules hold the transformations, which take and return DataFrames.
"""
