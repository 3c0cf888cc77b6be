"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and a
query function of ``(spark, folder of tables)`` that applies it to a whole table.
Nothing else in the package imports this subpackage.
"""
