"""DataFrame-to-DataFrame building blocks.

Operators take DataFrames with the canonical column names of the raw tables
and return DataFrames. None of them reads files, collects rows or looks at
the clock: ``as_of`` is always an argument.
"""
