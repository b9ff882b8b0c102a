"""Operators that prepare web text as training data for language models.

Each module holds one operator: a function of DataFrames with parameters, and a job of
``(spark, data_dir)`` that applies it to the whole ``documents`` or ``pages`` table.
Nothing else in the library imports this subpackage.
"""
