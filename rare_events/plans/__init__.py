"""Batch jobs for the fatal-collision analysis.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write
output accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory holds reference SQL for the jobs with exact results, which tests compare against.
"""
