"""Operators that turn raw text into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with a ``text`` column, plus a ``doc_id`` column if it
works across documents. Null values and duplicate rows are allowed. Output columns overwrite input columns of
the same name, and an empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
