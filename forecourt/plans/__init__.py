"""Batch jobs.

Each job over the input tables takes `(spark, data_dir)` and returns a DataFrame. Jobs that write
output also accept an `output_dir`. If it is omitted, the output goes to the application's
scratch directory and is retained only for the lifetime of the application.
"""
