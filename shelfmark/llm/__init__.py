"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Null text is treated as empty, and
output columns overwrite existing columns of the same name. The rest of the library doesn't depend on this subpackage.
"""
