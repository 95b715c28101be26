"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns, both of
which may contain nulls and duplicates. Columns added by an operator overwrite input columns of the
same name, and all other columns pass through regardless of name. Where a docstring lists the
output columns, the list is exhaustive.
"""
