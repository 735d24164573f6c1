"""Operators that turn a table of documents into training data for language models.

Input DataFrames have an integer `doc_id` column and a `text` column. Each operator selects only the
columns it needs, so extra columns never cause name collisions. Empty input produces empty output.
"""
