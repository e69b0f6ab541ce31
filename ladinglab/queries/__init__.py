"""Job entry points: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the input tables defined in `sources.tables`. Jobs that write tables also take
`output_dir`, the warehouse root, which defaults to a new one in the cluster's shared directory.

Jobs with an exact result have an adjacent `..._SQL` constant containing a straightforward DuckDB
reference query. The tests compare each job's output against it.
"""
