"""Operators that turn a raw text corpus into training data for language models.

Text operators take a DataFrame with `doc_id` (integer) and `text` columns. Other columns may have any name:
an operator either drops them or passes them through, overwriting any that share a name with its output columns.
Nothing else in the library depends on this subpackage.
"""
