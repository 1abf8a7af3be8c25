"""Jobs: each reads the warehouse tables from a folder and returns a DataFrame.

The ``*_SQL`` constants beside a job state what it returns as a DuckDB query over
the same tables, registered as views under their names; the tests compare the
job with them."""
