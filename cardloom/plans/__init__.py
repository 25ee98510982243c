"""Batch jobs. Each takes a Spark session and a source directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. If it is omitted, the output goes to a temporary
directory that exists for the lifetime of the Spark application.

Jobs with an exact, deterministic result have a DuckDB reference query in a ``.sql`` file of the same
name next to their module. The tests compare the job's output with that query's result.
"""
