"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs with multiple outputs also take
an ``output_dir`` to publish them to. A ``.sql`` file named after a job is its DuckDB reference implementation,
which is not written to scale; the tests compare the job's output against it.
"""
