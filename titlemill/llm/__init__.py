"""Operators that prepare text corpora for training language models. See ``README.md`` in this folder for usage.

Operators that return their input columns overwrite any with the same name as an output column. All other columns
pass through unchanged, regardless of name. Rows are never merged just because they share an id.
"""
