"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames with an integer `doc_id`, a `text` column and any additional columns. Null text is treated as
empty. Operators that add columns overwrite existing columns of the same name; the rest read only the columns they
specify. Nothing else in the library depends on this package.
"""
