"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this package. `jobs` runs each operator
over a folder of tables; the other modules take and return DataFrames.
"""
