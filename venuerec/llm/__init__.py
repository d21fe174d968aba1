"""Operators that turn a raw text corpus into training data for language models.

Input documents are a DataFrame with an integer `doc_id` column and a `text` column. Operators that return
documents preserve all other columns; an added column overwrites any input column with the same name.
"""
