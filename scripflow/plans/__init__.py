"""Named queries over a data folder of Parquet tables. Each takes (spark, folder).

A query that wraps a job runs the whole job, writes to the session's shared folder, and returns the
job's main table. The `sql` folder holds equivalent DuckDB queries for results that SQL can express.
"""
