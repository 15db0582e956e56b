"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless its docstring says otherwise, an
operator that adds columns preserves all input rows and all other columns, and an output column
overwrites an input column of the same name. Empty input produces empty output.
"""
