"""Data models, grouped by domain.

A model is a function from DataFrames to a DataFrame. Each has an entry point that takes a SparkSession and
a data directory. Models that can be expressed in SQL also have a reference ``.sql`` file used by the tests.
"""
