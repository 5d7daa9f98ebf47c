"""General-purpose DataFrame operators that remain exact and parallel under heavy key skew.

Temporary columns are prefixed with an underscore, so input DataFrames should not have columns with that prefix.
"""
