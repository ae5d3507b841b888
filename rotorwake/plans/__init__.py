"""Named queries over a *data folder*, which contains the six standard tables as `NAME.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that wrap a job run it end to
end, writing to a scratch directory under `spark.checkpoint.dir`. Queries that wrap a streaming job
replay the table in batches, stopping and resuming the job between batches.

If a query can be expressed in SQL, the adjacent `NAME.sql` is its DuckDB reference implementation.
"""
