"""Batch jobs that combine the operators with the book catalogue's business rules.

A function taking ``(spark, data_dir)`` is a complete job over a directory of input tables. The
other functions take DataFrames and stored tables, for use in your own application.
"""
