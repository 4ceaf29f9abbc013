"""Structured Streaming jobs.

Each job has a class that accepts any streaming DataFrame with the required columns, and a function
taking `(spark, data_dir)` that streams an input table through it and returns the stored output.
"""
