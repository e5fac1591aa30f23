"""Operators for preparing text corpora: extraction, language, duplicates,
personal data, quality, mixing, tokenizing and vector search.

Every operator takes a DataFrame and returns one. ``jobs`` applies them to a
folder of stored tables.
"""
