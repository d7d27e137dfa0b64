"""Reports and jobs exposed as `(spark, data_dir)` functions that run on a table export or a store.

Jobs that write data use a new store under the session's shared directory and return their output.
Where a query can be expressed in plain SQL, an adjacent `<NAME>_SQL` constant holds the DuckDB
reference query over the exported tables. The tests compare each function's result against it.
"""
