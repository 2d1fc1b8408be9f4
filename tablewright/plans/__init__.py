"""Batch jobs, composed from the operators and grouped by dataset.

Each module has two kinds of entry point. Functions that take DataFrames, stores or paths are intended for
scheduled jobs. Functions that take ``(spark, data_dir)`` run the same logic on a directory of standard input
tables (see ``tablewright.sources.tables``) and write any output to a new scratch directory.
"""
