"""Runnable jobs and reports. Each takes a SparkSession and a directory, and returns a DataFrame.

A ``landing`` argument is a directory of raw tables. A ``source`` argument may also be a built
warehouse, in which case its curated tables, scores and profiles are read rather than recomputed.
Jobs that write data take an ``output`` directory, which defaults to a new directory under the
cluster's shared working directory.
"""
