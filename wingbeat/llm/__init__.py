"""Operators that turn a raw text corpus into training data for language models.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Additional columns may
have any name: reports ignore them, and filters pass them through unchanged.
"""
